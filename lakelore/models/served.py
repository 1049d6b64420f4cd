"""Clients for models served through JSON HTTP APIs."""

import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from lakelore.models.interfaces import ModelError

# Error messages for failed calls. STATUS_ERROR is followed by the HTTP status code.
CONNECTION_ERROR = "Connection error"
STATUS_ERROR = "Error: "
BAD_REPLY = "Bad reply"
TIMED_OUT = "Timed out"


@dataclass(frozen=True, kw_only=True)
class _Endpoint:
    url: str
    name: str
    timeout_seconds: float = 120.0
    opener: Callable[..., Any] = urllib.request.urlopen

    @property
    def backend(self) -> str:
        """The model name and endpoint address, excluding any credentials in the URL."""
        url_parts = urllib.parse.urlsplit(self.url)
        return f"{self.name}@{url_parts.netloc.rpartition('@')[2]}{url_parts.path}"

    def _post(
        self, body: Mapping[str, Any], response_key: str, expected_type: type
    ) -> Any:
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        try:
            with self.opener(request, timeout=self.timeout_seconds) as response:
                value = json.load(response)[response_key]
        except urllib.error.HTTPError as exc:
            raise ModelError(f"{STATUS_ERROR}{exc.code}") from exc
        except TimeoutError as exc:
            raise ModelError(TIMED_OUT) from exc
        except OSError as exc:
            # Connection timeouts are wrapped in a URLError.
            timed_out = isinstance(getattr(exc, "reason", None), TimeoutError)
            raise ModelError(TIMED_OUT if timed_out else CONNECTION_ERROR) from exc
        except (ValueError, KeyError, TypeError) as exc:
            raise ModelError(BAD_REPLY) from exc
        if not isinstance(value, expected_type):
            raise ModelError(BAD_REPLY)
        return value


@dataclass(frozen=True, kw_only=True)
class ServedModel(_Endpoint):
    """Client for a language model at ``url`` that returns ``{"response": text}`` for a prompt.

    Per-request options override ``default_options``. ``opener`` sends the request; replace it to
    add authentication or a proxy.
    """

    default_options: Mapping[str, Any] = field(default_factory=dict)

    def complete(self, prompt: str, model_name: str, options: Mapping[str, Any]) -> str:
        """Send one prompt and wait up to ``timeout_seconds`` for the response."""
        merged_options = {**self.default_options, **options}
        body = {
            "model": model_name,
            "prompt": prompt,
            "stream": False,
            "options": merged_options,
        }
        return self._post(body, "response", str)


@dataclass(frozen=True, kw_only=True)
class ServedEmbedder(_Endpoint):
    """Client for an embedding model at ``url`` that returns ``{"embeddings": [...]}``."""

    dimension: int

    def embed(self, texts: Sequence[str]) -> list[list[float]]:
        """Embed a batch of texts in a single request."""
        return self._post(
            {"model": self.name, "input": list(texts)}, "embeddings", list
        )
