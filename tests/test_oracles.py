"""Jobs with a plain-SQL statement of their result agree with DuckDB."""

from __future__ import annotations

import pytest

from riskledger.plans import jobs
from riskledger.plans.oracles import ORACLE_SQL
from tests.compare import diff, duck_rows, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, mid_dir, name):
    got = spark_rows(getattr(jobs, name)(spark, mid_dir))
    want = duck_rows(mid_dir, ORACLE_SQL[name])
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, f"spark-only {only_spark} sql-only {only_sql}"
