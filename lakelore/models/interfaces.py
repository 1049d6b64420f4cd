"""Interfaces for user-supplied embedding and language models.

Models are pickled and sent to every task, so they should load weights and open connections lazily
rather than in the constructor. Spark may retry tasks, so calls have at-least-once semantics.
"""

from collections.abc import Mapping, Sequence
from typing import Any, Protocol


class Embedder(Protocol):
    """Embeds texts as vectors of length ``dimension``. Collections record its ``name``."""

    name: str
    dimension: int

    def embed(self, texts: Sequence[str]) -> Sequence[Sequence[float]]:
        """Return one vector per text, in input order."""


class LanguageModel(Protocol):
    """Completes prompts. ``name`` is the default model for requests that don't specify one."""

    name: str

    def complete(self, prompt: str, model_name: str, options: Mapping[str, Any]) -> str:
        """Return the response to a prompt. ``options`` holds the sampling options that were set."""


def get_backend_name(model: Embedder | LanguageModel) -> str:
    """Return the model's ``backend``, falling back to its class and name.

    Stored responses are reused only for the backend that generated them.
    """
    return getattr(model, "backend", None) or f"{type(model).__qualname__}:{model.name}"


class ModelError(Exception):
    """An expected model call failure. Its message is stored verbatim as the row's error."""


def describe_failure(exc: Exception) -> str:
    """Return the error message to record for a failed call."""
    if isinstance(exc, ModelError):
        return str(exc)
    return f"{type(exc).__name__}: {exc}"
