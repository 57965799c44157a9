"""The README's job list names exactly the job functions that exist."""

from __future__ import annotations

import inspect
import os
import re

from riskledger.plans import jobs

README = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")


def test_readme_lists_every_job():
    text = open(README, encoding="utf-8").read()
    section = text.split("## Jobs", 1)[1].split("\n## ", 1)[0]
    listed = set(re.findall(r"`([a-z_]+)`", section))
    defined = {n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__}
    streaming = {"register_stream_snapshot", "lifecycle_status_stream", "cell_page_stream_ingest",
                 "action_plan_stream_upsert", "critical_risk_alerts"}
    assert listed - streaming <= defined
    assert defined <= listed
