"""Deterministic stub models for dry runs and tests. They need no weights or network access."""

import hashlib
import re
import sys
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np

from lakelore.functions.text import WHITE_SPACE
from lakelore.models.interfaces import ModelError

# Tokens are runs of Unicode alphanumeric characters; words are runs of non-whitespace.
_TOKEN_PATTERN = re.compile(r"[^\W_]+")
_WORD_PATTERN = re.compile(f"[^{WHITE_SPACE}]+")
_CACHE_BYTES = 8 * 2**20
# Approximate overhead per cache entry, excluding the token string.
_ENTRY_BYTES = 64


class _TokenHashCache(dict):
    """A memory-bounded cache of the first 32 bits of each token's MD5 hash."""

    held_bytes = 0

    def __missing__(self, token: str) -> int:
        if self.held_bytes >= _CACHE_BYTES:
            self.clear()
            self.held_bytes = 0
        self.held_bytes += sys.getsizeof(token) + _ENTRY_BYTES
        digest = hashlib.md5(token.encode(), usedforsecurity=False).digest()
        return self.setdefault(token, int.from_bytes(digest[:4]))


class HashingEmbedder:
    """Signed feature hashing of lowercased tokens (Weinberger et al., ICML 2009).

    Texts that share words get similar vectors, which is enough for plausible retrieval results.
    """

    def __init__(self, dimension: int = 64, name: str = "stand-in"):
        self.name, self.dimension = name, dimension
        self._hashes = _TokenHashCache()

    def embed(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Embed texts by adding 1 or -1 to each token's hash bucket."""
        return [self._embed_one(text) for text in texts]

    def _embed_one(self, text: str) -> np.ndarray:
        tokens = _TOKEN_PATTERN.findall(text.lower())
        hashes = np.fromiter(
            map(self._hashes.__getitem__, tokens), np.int64, len(tokens)
        )
        counts = np.bincount(
            hashes % (2 * self.dimension), minlength=2 * self.dimension
        )
        return counts[: self.dimension] - counts[self.dimension :]


class DigestModel:
    """Returns the prompt's SHA-256 hash, so any change to the prompt changes the response."""

    name = "default"
    backend = "stand-in"

    def complete(self, prompt: str, model_name: str, options: Mapping[str, Any]) -> str:
        """Hash the prompt, simulating a context overflow above ``num_ctx`` words, if set."""
        limit = options.get("num_ctx")
        if (
            limit is not None
            and len(prompt) > limit
            and len(_WORD_PATTERN.findall(prompt)) > limit
        ):
            raise ModelError("context_overflow")
        return hashlib.sha256(prompt.encode()).hexdigest()


STAND_IN_EMBEDDER = HashingEmbedder()
STAND_IN_MODEL = DigestModel()
