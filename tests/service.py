"""A stand-in for the page service. It runs inside the tasks and notes its calls in a file."""

import json
import os
from pathlib import Path

from tallyworks.writeback.calls import RateLimit, ApiResponse

FAST_RATE_LIMIT = RateLimit(per_second=1000, workers=2, first_backoff=0.001)


def make_fake_service(log: Path):
    """Sets titles, except on pages whose id says how the call goes wrong."""

    def call(request):
        with open(log, "a") as calls:
            calls.write(request["page_id"] + "\n")
        if request["page_id"] == "crashes" and log.read_text().count("crashes") == 1:
            os._exit(1)
        if request["page_id"] == "raises":
            raise TimeoutError("no answer")
        if request["page_id"].isdigit():
            return ApiResponse(int(request["page_id"]), "{}")
        sent = json.loads(request["payload"])["properties"]["Name"]["title"][0]["text"][
            "content"
        ]
        title = "other" if request["page_id"] == "ignores" else sent
        return ApiResponse(
            200,
            json.dumps({"properties": {"Name": {"title": [{"plain_text": title}]}}}),
        )

    return lambda: call


def read_logged_calls(log: Path):
    return sorted(log.read_text().split()) if log.exists() else []
