"""Model interfaces used by jobs, offline stubs, and clients for model-serving endpoints."""

from lakelore.models.interfaces import Embedder, LanguageModel, ModelError
from lakelore.models.served import ServedEmbedder, ServedModel
from lakelore.models.stand_ins import (
    STAND_IN_EMBEDDER,
    STAND_IN_MODEL,
    DigestModel,
    HashingEmbedder,
)

__all__ = [
    "STAND_IN_EMBEDDER",
    "STAND_IN_MODEL",
    "DigestModel",
    "Embedder",
    "HashingEmbedder",
    "LanguageModel",
    "ModelError",
    "ServedEmbedder",
    "ServedModel",
]
