"""A scripted transport for the REST data source: responses come from a
JSON file instead of a server. The payloads and keys in the tests are made
up for the tests."""

from __future__ import annotations

import json


def scripted(**options):
    with open(options["transport.script"]) as fh:
        script = json.load(fh)
    calls: dict[tuple[str, str], int] = {}

    def fetch(url: str, headers: dict, timeout: float):
        unit = url.split("/")[-1].split("?")[0]
        page = url.split("page=")[-1] if "page=" in url else "1"
        responses = script[unit].get(page) or script[unit].get("*")
        n = calls.get((unit, page), 0)
        calls[(unit, page)] = n + 1
        status, body = responses[min(n, len(responses) - 1)]
        return status, body

    return fetch
