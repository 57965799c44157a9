"""Stream jobs equal their batch counterparts, on odd rows too; a batch that is
handled again changes nothing; CSV lines wait for their header."""

from __future__ import annotations

import pytest

from riskledger.plans import jobs
from riskledger.plans.register import RegisterChain
from riskledger.sources.cells import API_COLUMNS
from riskledger.streaming import jobs as streams
from riskledger.streaming.plans import ActionStream, line_events
from riskledger.streaming.register import RegisterStream
from tests.test_audits_brute_force import rows, same


@pytest.mark.parametrize("stream, batch, columns", [
    (streams.register_stream_snapshot, jobs.monthly_snapshot_full, None),
    (streams.lifecycle_status_stream, jobs.risk_lifecycle_status, None),
    (streams.cell_page_stream_ingest, jobs.cell_page_ingest, [c for c in API_COLUMNS if c != "processing_timestamp"]),
    (streams.action_plan_stream_upsert, jobs.action_plan_upsert, None),
])
def test_stream_equals_batch_on_odd_rows(spark, odd_dir, stream, batch, columns):
    same(rows(stream(spark, odd_dir), columns), rows(batch(spark, odd_dir), columns))


def test_a_replayed_batch_changes_nothing(spark, small_dir, tmp_path):
    chain = RegisterChain(spark, small_dir)
    register = RegisterStream(spark, str(tmp_path / "tables"), chain.plans, chain.api)
    register.run(streams.stream_table(spark, small_dir, "risk_records").filter("line_id % 2 = 0"), str(tmp_path / "progress"))
    rest = chain.table("risk_records").filter("line_id % 2 <> 0 OR line_id IS NULL")
    register.process(rest, 1)
    register.process(rest, 1)
    same(rows(register.snapshot()), rows(chain.snapshot))
    same(rows(register.status()), rows(chain.status()))


def test_lines_wait_for_their_header(spark, tmp_path):
    # Made up for the test.
    lines = [("a.csv", 1, "PLANT;PLAN_ID;ACTION"), ("a.csv", 2, "North;P1;Fix rail"), ("a.csv", 3, "North;P2;Add sign"),
             ("b.csv", 1, "ACTION;PLAN_ID;PLANT"), ("b.csv", 2, "Fix rail;P1;North")]
    actions = ActionStream(spark, str(tmp_path / "tables"))

    def arrive(batch_id, *numbers):
        found = spark.createDataFrame([lines[n] for n in numbers], "file_name string, line_no int, line string")
        actions.process(line_events(found), batch_id)
        return sorted((r.plant, r.plan_id, r.action, r.versions) for r in actions.table().collect())

    assert arrive(0, 1, 4) == []
    assert arrive(1, 0) == [("NORTH", "P1", "Fix rail", 1)]
    assert arrive(2, 2, 3) == [("NORTH", "P1", "Fix rail", 2), ("NORTH", "P2", "Add sign", 1)]
    assert arrive(2, 2, 3) == [("NORTH", "P1", "Fix rail", 2), ("NORTH", "P2", "Add sign", 1)]
