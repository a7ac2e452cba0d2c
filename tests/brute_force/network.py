"""Simulate a download by replaying recorded HTTP responses sequentially."""

import re
from typing import NamedTuple
from urllib.parse import urljoin


class Download(NamedTuple):
    outcome: str
    duration_ms: int
    status: int | None = None
    final_url: str | None = None
    body: bytes | None = None

    @property
    def text(self):
        return None if self.body is None else self.body.decode(errors="replace")


def download(responses, url):
    elapsed_ms = 0
    for _ in range(21):
        if not re.match("(?i)(https?|ftp)://", url):
            return Download("refused_scheme", elapsed_ms)
        if (response := responses.get(url)) is None:
            return Download("connection_error", elapsed_ms)
        if (elapsed_ms := elapsed_ms + response.delay_ms) > 30_000:
            return Download("timeout", 30_000)
        if response.failure is not None or response.status is None:
            return Download("connection_error", elapsed_ms)
        if response.status // 100 == 2:
            return Download(
                "ok", elapsed_ms, response.status, url, response.body or b""
            )
        if response.status not in (301, 302, 303, 307, 308):
            return Download("http_error", elapsed_ms, response.status)
        location_headers = (
            h for h in response.headers or [] if (h["name"] or "").lower() == "location"
        )
        if not (
            locations := [
                header["value"] for header in location_headers if header["value"]
            ]
        ):
            return Download("bad_redirect", elapsed_ms)
        url = urljoin(url, locations[0])
    return Download("too_many_redirects", elapsed_ms)
