"""A summariser backed by any hosted model that supports the chat completions API."""

import json
import os
import urllib.error
import urllib.request
from dataclasses import dataclass
from http import HTTPStatus

from hustings.operators.model_summaries import PermanentFailure

_RETRYABLE_STATUSES = (
    HTTPStatus.REQUEST_TIMEOUT,
    HTTPStatus.CONFLICT,
    HTTPStatus.TOO_MANY_REQUESTS,
)


@dataclass(frozen=True)
class ChatModel:
    """Sends a prompt as one user message. The API key is read from the executor's environment, not the query plan."""

    endpoint: str
    model: str
    key_variable: str = "CHAT_API_KEY"
    key_header: str = "Authorization"
    temperature: float = 0.7
    timeout: float = 120.0

    def __call__(self, prompt: str) -> str:
        try:
            with urllib.request.urlopen(
                self.request(prompt), timeout=self.timeout
            ) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except urllib.error.HTTPError as error:
            if (
                error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                and error.code not in _RETRYABLE_STATUSES
            ):
                raise PermanentFailure(
                    f"the model refused the request with status {error.code}"
                ) from error
            raise

    def request(self, prompt: str) -> urllib.request.Request:
        body = {
            "model": self.model,
            "temperature": self.temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(
            self.endpoint,
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        if api_key := os.environ.get(self.key_variable):
            scheme = "Bearer " if self.key_header == "Authorization" else ""
            request.add_unredirected_header(self.key_header, scheme + api_key)
        return request
