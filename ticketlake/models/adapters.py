"""A loader for hosted language models. The HTTP library is imported lazily on the executors."""

from __future__ import annotations

import os
from dataclasses import dataclass

from ticketlake.models.inference import LanguageModel


@dataclass(frozen=True)
class ChatEndpoint:
    """Loads a client for a hosted chat-completions API at ``url``.

    The API key is read on each executor from the environment variable ``key_variable``, so it never appears in
    query plans or logs. Throttled and failed requests are retried with exponential backoff.
    """

    url: str
    model: str
    key_variable: str = "TICKETLAKE_API_KEY"
    timeout_seconds: float = 60
    retries: int = 4

    def __call__(self) -> LanguageModel:
        import requests
        from requests.adapters import HTTPAdapter, Retry

        retry = Retry(
            self.retries,
            backoff_factor=1,
            status_forcelist=(429, 500, 502, 503),
            allowed_methods=None,
        )
        session = requests.Session()
        session.mount(self.url, HTTPAdapter(max_retries=retry))
        if api_key := os.environ.get(self.key_variable):
            session.headers["Authorization"] = f"Bearer {api_key}"

        def complete(prompt: str, max_tokens: int) -> str:
            # The request and response schemas follow the chat-completions protocol.
            body = {
                "model": self.model,
                "messages": [{"role": "user", "content": prompt}],
                "max_tokens": max_tokens,
            }
            response = session.post(self.url, json=body, timeout=self.timeout_seconds)
            response.raise_for_status()
            return response.json()["choices"][0]["message"]["content"]

        return complete
