"""Test doubles that record model calls, inject failures and simulate partial writes."""

import json
import os
import sys
import uuid
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from lakelore.models import DigestModel, HashingEmbedder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class CallLog:
    """File-backed log that collects calls across worker processes."""

    def __init__(self, log_dir: Path):
        self.folder = log_dir / f"calls-{uuid.uuid4().hex}"
        self.folder.mkdir()

    def add(self, call) -> None:
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(call))

    def calls(self) -> list:
        return [json.loads(file.read_text()) for file in self.folder.iterdir()]


class SpyEmbedder(HashingEmbedder):
    """Fake embedder that logs each batch and raises if any text contains ``poison``."""

    def __init__(self, log_dir: Path, poison: str | None = None):
        super().__init__()
        self.log, self.poison = CallLog(log_dir), poison

    def embed(self, texts):
        self.log.add(list(texts))
        if self.poison and any(self.poison in text for text in texts):
            raise RuntimeError("poisoned")
        return super().embed(texts)

    def texts(self) -> list[str]:
        return sorted(text for batch in self.log.calls() for text in batch)


class SpyModel(DigestModel):
    """Fake model that logs each call and raises if the prompt contains ``poison``."""

    def __init__(self, log_dir: Path, poison: str | None = None):
        self.log, self.poison = CallLog(log_dir), poison

    def complete(self, prompt, model_name, options):
        self.log.add({"prompt": prompt, "model": model_name, "options": options})
        if self.poison and self.poison in prompt:
            raise RuntimeError("poisoned")
        return super().complete(prompt, model_name, options)


def _crash_on_first_attempt() -> None:
    if TaskContext.get().attemptNumber() == 0:
        os._exit(1)


class CrashingEmbedder(HashingEmbedder):
    """Fake embedder that kills its worker process on the first task attempt."""

    def embed(self, texts):
        _crash_on_first_attempt()
        return super().embed(texts)


class CrashingModel(DigestModel):
    """Fake model that kills its worker process on the first task attempt."""

    def complete(self, prompt, model_name, options):
        _crash_on_first_attempt()
        return super().complete(prompt, model_name, options)


def simulate_partial_write(output_dir: str | Path) -> None:
    """Simulate a killed job's output: a truncated data file and no commit marker."""
    Path(output_dir).mkdir(parents=True)
    (Path(output_dir) / "part-00000-cut.parquet").write_bytes(b"PAR1 cut off")
