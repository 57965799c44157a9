"""Export files with quoted line breaks, own column orders and odd headers.
All records are made up for the test."""

from __future__ import annotations

import csv
import io
import random

from riskledger.sources.files import load_register_files, read_export_files

COLUMNS = ("plant", "update_date", "description", "item")


def write(path, header, rows, end="\n"):
    out = io.StringIO()
    csv.writer(out, delimiter=";", lineterminator=end).writerows([header, *rows])
    path.write_bytes(out.getvalue().encode())


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_headers_and_line_breaks(spark, tmp_path):
    write(tmp_path / "a.csv", ["Plant", "Update Date", "Descrição", "Item", "Description"],
          [["Plant A", "2024-01-02", "other", " 7 ", 'two\nlines; "quoted"'], ["", "x", "", "1\r\n2", "\n\n"]])
    write(tmp_path / "b 1.csv", ["ITEM", " Plant "], [["8", "Plant B"], ["9", '"']], end="\r\n")
    (tmp_path / "c.csv").write_text('\n\nitem;plant\n\n1\n;;\n2;P;more\n')
    (tmp_path / "empty.csv").write_text("")
    assert found(read_export_files(spark, str(tmp_path), COLUMNS)) == sorted([
        ("a.csv", "Plant A", "2024-01-02", 'two\nlines; "quoted"', " 7 "), ("a.csv", None, "x", "\n\n", "1\r\n2"),
        ("b 1.csv", "Plant B", None, None, "8"), ("b 1.csv", '"', None, None, "9"),
        ("c.csv", None, None, None, "1"), ("c.csv", None, None, None, None), ("c.csv", "P", None, None, "2")], key=repr)


def test_blocks_that_begin_inside_quotes(spark, tmp_path):
    """Files cut into many small blocks, some without a single record start."""
    pick = random.Random(3)
    rows = [["".join(pick.choices('ab;"\n é', k=pick.choice([0, 3, 30, 900]))) or None for _ in range(4)] for _ in range(400)]
    write(tmp_path / "a.csv", COLUMNS, rows)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "700")
    try:
        got = read_export_files(spark, str(tmp_path), COLUMNS)
        assert got.count() == 400
        assert found(got) == sorted([("a.csv", *r) for r in rows], key=repr)
    finally:
        spark.conf.set(size, before)


def test_typed_table(spark, tmp_path):
    write(tmp_path / "r.csv", ["Risk Score", "update_date", "Item"], [["37,5", "02/01/2024", "7"], ["n/a", "", "7"]])
    for _ in range(2):
        table = load_register_files(spark, str(tmp_path / "r.csv"), str(tmp_path / "table"))
    assert table.columns[0] == "source_file" and table.count() == 2
    row = table.filter("risk_score IS NOT NULL").first()
    assert (row.risk_score, str(row.update_date), row["item"], row.data_source) == (37.5, "2024-01-02 00:00:00", "7", "CSV")
