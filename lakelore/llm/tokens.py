"""Tokenize text on executors and mark sentence boundaries in the token ids."""

import os
import re
from collections.abc import Callable, Sequence
from itertools import batched, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The high bit of a token id marks the last token of a sentence.
SENTENCE_END = np.uint32(2**31)

_SENTENCE_END_PATTERN = re.compile(r"""[.!?。！？]["')\]]*(?![^\x20\x09-\x0D])""")
# Latin letters followed by punctuation. The lowercased stem and the tail are looked up separately.
_PLAIN_WORD_PATTERN = "^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<tail>[!#$%&*,.:;?]*)$"
_PROBE_TEXT = (
    " It's\t3.5  o'clock,\r\nÉté\x0b(x) \u0301e\x0c中文. Mixed CASE, and stops?! End. "
)
_SEPARATOR = "~"
_WORDS_PER_CALL = 128


def default_tokenizer_path() -> str:
    """Return the path of the word-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get the worker's encoder.

    Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """A wrapper around a ``tokenizers`` tokenizer, built from its JSON definition.

    A probe text checks whether the tokenizer ignores case and whitespace and splits off
    punctuation. If so, texts can be encoded word by word, and the encoder caches the first
    ``cached_words`` distinct words, which avoids most of the tokenization work.
    """

    def __init__(self, definition: str, cached_words: int = 500_000):
        self._cached_words = cached_words
        self._known: dict[bytes, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._by_words = self._encode_by_words([_PROBE_TEXT.encode()]) == [
            self._encode_whole(_PROBE_TEXT)
        ]

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode UTF-8 texts as little-endian uint32 token ids with sentence-end flags."""
        if self._by_words:
            return self._encode_by_words(texts)
        return [self._encode_whole(text.decode(errors="replace")) for text in texts]

    def _encode_by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_array = words.values.dictionary_encode()
        stems, tails = pc.extract_regex(
            dict_array.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        stems = pc.coalesce(pc.ascii_lower(stems), dict_array.dictionary)
        parts = self._look_up(stems), self._look_up(tails.fill_null(""))
        ids = pc.binary_join_element_wise(*parts, b"")
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_array.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_array = words.view(pa.binary()).dictionary_encode()
        cache = self._known
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        for cache_misses in batched(
            filterfalse(cache.__contains__, distinct_words), _WORDS_PER_CALL
        ):
            cache.update(zip(cache_misses, self._encode_words(cache_misses)))
        ids = pa.array(list(map(cache.__getitem__, distinct_words)), pa.binary())
        while len(cache) > self._cached_words:
            cache.popitem()
        return ids.take(dict_array.indices)

    def _encode_whole(self, text: str) -> bytes:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        sentence_ends = [match.end() for match in _SENTENCE_END_PATTERN.finditer(text)]
        end_indices = (
            np.searchsorted([start for start, _ in encoded.offsets], sentence_ends) - 1
        )
        ids[end_indices[end_indices >= 0]] |= SENTENCE_END
        return ids.tobytes()

    def _encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words in one tokenizer call, delimited by a single-token separator."""
        texts = [word.decode(errors="replace") for word in words]
        separator = self._separator
        ids = self._ids("".join(f"{text} {_SEPARATOR} " for text in texts))
        ends = (
            np.flatnonzero(ids == separator[0])
            if len(separator) == 1
            else np.zeros(0, int)
        )
        starts = np.append(0, ends[:-1] + 1)
        if len(ends) != len(words) or (starts == ends).any():
            return [self._encode_whole(text) for text in texts]
        ids[
            ends[[bool(_SENTENCE_END_PATTERN.search(text)) for text in texts]] - 1
        ] |= SENTENCE_END
        data = ids.tobytes()
        return [
            data[4 * start : 4 * end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
