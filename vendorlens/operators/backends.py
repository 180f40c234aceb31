"""Clients for real model endpoints, to plug into the judge and embedder hooks.

Both speak the widely used chat-completions and embeddings HTTP shapes and
use only the standard library. Each is a picklable factory: Spark ships it to
the executors and each task creates its own client. Neither is called in
tests here, which have no network; the request bodies are built by pure
functions that are tested.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable

# The judge's reply contract: outliers (strings) and reason required, an
# optional binary is_outlier.
REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        "outliers": {"type": "array", "items": {"type": "string"}},
        "is_outlier": {"type": "integer", "enum": [0, 1]},
        "reason": {"type": "string"},
    },
    "required": ["outliers", "reason"],
    "additionalProperties": False,
}

DEFAULT_MAX_TOKENS = 500


def chat_request(model: str, prompt: str, max_tokens: int = DEFAULT_MAX_TOKENS,
                 schema: dict | None = REPLY_SCHEMA) -> dict:
    """Body of a single-message chat request with a strict JSON reply schema."""
    body = {"model": model, "messages": [{"role": "user", "content": prompt}], "max_tokens": max_tokens}
    if schema is not None:
        body["response_format"] = {"type": "json_schema",
                                   "json_schema": {"name": "outlier_reply", "schema": schema, "strict": True}}
    return body


def embeddings_request(model: str, texts: list[str]) -> dict:
    return {"model": model, "input": texts}


def _post(url: str, body: dict, token: str | None, timeout: float, retries: int) -> dict:
    data = json.dumps(body).encode("utf-8")
    headers = {"Content-Type": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    for attempt in range(retries + 1):
        try:
            req = urllib.request.Request(url, data=data, headers=headers, method="POST")
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except Exception:
            if attempt == retries:
                raise
            time.sleep(2 ** attempt)
    raise RuntimeError("unreachable")


class ChatJudge:
    """Judge factory for a chat-completions endpoint.

    ``url`` is the full endpoint URL, ``model`` the served model name. Each
    call sends the prompt as one user message with the reply schema and
    token cap and returns the reply text. No temperature or seed is set.
    """

    def __init__(self, url: str, model: str, token: str | None = None, max_tokens: int = DEFAULT_MAX_TOKENS,
                 schema: dict | None = REPLY_SCHEMA, timeout: float = 120.0, retries: int = 2):
        self.url, self.model, self.token = url, model, token
        self.max_tokens, self.schema, self.timeout, self.retries = max_tokens, schema, timeout, retries

    def __call__(self) -> Callable[[str, list], str]:
        def judge(prompt: str, items: list) -> str:
            reply = _post(self.url, chat_request(self.model, prompt, self.max_tokens, self.schema),
                          self.token, self.timeout, self.retries)
            return reply["choices"][0]["message"]["content"]

        return judge


class EmbeddingsClient:
    """Embedder client factory for an embeddings endpoint, for
    :class:`vendorlens.operators.embedders.BatchEmbedder`. Texts are sent in
    requests of at most ``batch_size``."""

    def __init__(self, url: str, model: str, token: str | None = None, batch_size: int = 64,
                 timeout: float = 120.0, retries: int = 2):
        self.url, self.model, self.token = url, model, token
        self.batch_size, self.timeout, self.retries = batch_size, timeout, retries

    def __call__(self) -> Callable[[list[str]], list[list[float]]]:
        def embed(texts: list[str]) -> list[list[float]]:
            out: list[list[float]] = []
            for i in range(0, len(texts), self.batch_size):
                chunk = texts[i:i + self.batch_size]
                reply = _post(self.url, embeddings_request(self.model, chunk), self.token, self.timeout,
                              self.retries)
                data = sorted(reply["data"], key=lambda d: d["index"])
                out.extend([d["embedding"] for d in data])
            return out

        return embed
