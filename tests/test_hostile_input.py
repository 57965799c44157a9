"""Input that is legal but unusual must not end a job. All rows are made up
for the tests."""

import datetime as dt
import json
import tracemalloc

import pyarrow as pa

from riskledger.plans.models import critical_count_forecast
from riskledger.sources.cells import CELLS_AT_ONCE, _explode_pages, merge_cell_rows
from riskledger.sources.plans import split_fields, unquote


def test_quoted_fields(spark):
    long = "x" * 50_000
    lines = {
        f'a;"{long}""y;z";b': ["a", f'"{long}""y;z"', "b"],
        '"a"";b;c': ['"a"";b;c'],
        '"a""': ['"a""'],
        '"a";"";c': ['"a"', '""', "c"],
        "": [""],
    }
    rows = spark.createDataFrame([*enumerate(lines)], "n int, line string")
    got = rows.select("n", split_fields("line").alias("fields")).orderBy("n").collect()
    assert [r.fields for r in got] == [*lines.values()]
    value = rows.filter("n = 0").select(unquote(split_fields("line")[1]).alias("v")).first().v
    assert value == f'{long}"y;z'


def test_cell_without_header(spark):
    schema = ("source_unit string, row_id string, header_slug string, value string, "
              "batch_id long, page int, row_pos int, cell_pos int")
    cells = [("P", "1", None, "lost", 1, 1, 0, 0), ("P", "1", "item", "7", 1, 1, 0, 1), ("P", "2", None, "lost", 1, 1, 1, 0)]
    got = merge_cell_rows(spark.createDataFrame(cells, schema)).collect()
    assert sorted((r.row_id, r["item"]) for r in got) == [("1", "7"), ("2", None)]


def test_cells_of_many_pages_are_not_held_at_once():
    body = json.dumps([[{"header": "Item", "value": f"{row}-{cell}", "row_id": row} for cell in range(10)] for row in range(100)])

    def walk(pages: int) -> tuple[int, int]:
        """Cells found, and the most memory that they took in Python."""
        batch = pa.RecordBatch.from_pydict({
            "batch_id": pa.array([1] * pages, pa.int64()), "source_unit": ["P"] * pages,
            "page": pa.array(range(pages), pa.int32()), "body": [body] * pages})
        tracemalloc.start()
        sizes = [cells.num_rows for cells in _explode_pages(iter([batch]))]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert max(sizes) <= CELLS_AT_ONCE
        return sum(sizes), peak

    (few, low), (many, high) = walk(20), walk(60)
    assert (few, many) == (20_000, 60_000)
    assert high < 1.5 * low


def test_forecast_follows_the_whole_series(spark):
    first = dt.date(2020, 1, 1)
    months = [(first.year + m // 12, m % 12 + 1, m + 1) for m in range(60)]
    rows = [("PLA", y, m, 1) for y, m, n in months for _ in range(n)]
    snapshot = spark.createDataFrame(rows, "plant_code string, year_ref int, month_ref int, risk_level int")
    got = critical_count_forecast(snapshot).orderBy("step").collect()
    assert [round(r.forecast, 6) for r in got] == [61, 62, 63]
    assert got[0].history_months == 60
