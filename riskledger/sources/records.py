"""Action records as sent, with a column for every field that any of them has.

Spark's JSON functions write numbers anew (``1.50`` as ``1.5``), so the records
are cut by a small helper that keeps them as they are.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.session import work_path
from riskledger.sinks.tables import overwrite_merge_schema

PLACE = ("batch_id", "source_unit", "position")


class Number(str):
    """A JSON number as written."""


def json_text(value) -> str:
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    if isinstance(value, dict):
        return f"{{{','.join(f'{json.dumps(k, ensure_ascii=False)}:{json_text(v)}' for k, v in value.items())}}}"
    return json.dumps(value, ensure_ascii=False)


def records_of(body: str) -> Iterator[tuple[int, list[str], list[str | None]]]:
    """``(position, names, values)`` of each object in a JSON array; any other
    body has none."""
    try:
        found = json.loads(body, parse_float=Number, parse_int=Number)
    except ValueError:
        return
    for position, record in enumerate(found if isinstance(found, list) else []):
        if isinstance(record, dict):
            yield position, [*record], [None if v is None else str(v) if isinstance(v, str) else json_text(v) for v in record.values()]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(b, unit, *r) for b, unit, body in batch.itertuples(index=False) for r in records_of(body)]
        yield pd.DataFrame(rows, columns=[*PLACE, "names", "values"])


def column_names(fields: list[str]) -> dict[str, str]:
    """A column name for each field. Tables do not tell letter case apart, so
    a field that differs from another only there gets a number behind it."""
    taken, names = {c.lower() for c in PLACE}, {}
    for field in sorted(fields):
        name, n = field, 2
        while name.lower() in taken:
            name, n = f"{field}_{n}", n + 1
        taken.add(name.lower())
        names[field] = name
    return names


def load_plan_records(pages: DataFrame, table: str) -> DataFrame:
    """Replace the record table by the action objects of all good responses;
    columns of fields that occur no more stay, new ones are added.

    Returns ``batch_id, source_unit, position, fields``, the fields as
    ``(name, value)`` in the order of their names, the same ones in each row.
    Values are texts as sent; a missing field and a JSON null are NULL, and of
    a repeated key the last value counts. The responses are parsed once."""
    spark = pages.sparkSession
    good = pages.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    parsed = work_path(spark, "plan-records", fresh=True)
    (good.select("batch_id", "source_unit", "body")
     .mapInPandas(_cut, "batch_id long, source_unit string, position int, names array<string>, values array<string>").write.parquet(parsed))
    records = spark.read.parquet(parsed)

    # Field names are the schema of the table: few, whatever the number of records.
    fields = [r.name for r in records.select(F.explode("names").alias("name")).distinct().collect()]
    names = column_names(fields)

    def value(field: str) -> Column:
        place = F.array_position("names", F.lit(field)).cast("int")
        return F.try_element_at("values", F.when(place > 0, place))

    overwrite_merge_schema(records.select(*PLACE, *[value(f).alias(n) for f, n in names.items()]), table)
    every = F.array(*[F.struct(F.lit(f).alias("name"), F.col(f"`{n.replace('`', '``')}`").alias("value")) for f, n in names.items()])
    return spark.read.parquet(table).select(*PLACE, every.cast("array<struct<name:string,value:string>>").alias("fields"))


# Records are cut in Python workers, which need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
