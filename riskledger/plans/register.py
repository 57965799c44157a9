"""The register chain over a landing folder: ingest, unify, snapshot and
classify. :class:`RegisterChain` builds each stage lazily from the raw
tables once per job, so a report that needs several stages shares one plan.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.functions import month_start
from riskledger.operators.timeline import SEVERITY, classify_lifecycle, dense_timeline
from riskledger.plans.history import (
    UNIFIED_COLUMNS,
    attach_plans,
    dedup_versions,
    first_actions,
    history_candidates,
    monthly_snapshot,
    unified_history,
)
from riskledger.session import checkpoint_root
from riskledger.sources.cells import api_table, extract_cells, merge_cell_rows
from riskledger.sources.plans import action_plan_ingest, action_plan_lineage
from riskledger.sources.register import historical_register, register_with_raw
from riskledger.sources.tables import read_table, spread_scan


def snapshot_months(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as record-months keyed by the first day of the month."""
    return snapshot.select("record_id", month_start("year_ref", "month_ref").alias("month_ref"),
                           "risk", "risk_level", "plant")


def lifecycle_status(snapshot: DataFrame, direction: str = SEVERITY) -> DataFrame:
    """The status table: NEW / UNCHANGED / MITIGATED / DELETED per record
    and month, recomputed over the whole snapshot."""
    return classify_lifecycle(snapshot_months(snapshot), direction)


def lifecycle_dense(snapshot: DataFrame) -> DataFrame:
    return dense_timeline(snapshot_months(snapshot))


class RegisterChain:
    """Lazily built stages over the raw tables of one landing folder.

    ``run_time`` stamps the API rows; ``risk_filter`` restricts the register
    rows (for example to those loaded before a cutoff)."""

    def __init__(self, spark: SparkSession, root: str, run_time=None, risk_filter=None, materialize: bool = True):
        self.spark = spark
        self.materialize = materialize
        self.root = root
        self.run_time = run_time
        self.risk_filter = risk_filter

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @functools.cached_property
    def risk_records(self) -> DataFrame:
        df = self.table("risk_records")
        if self.risk_filter is not None:
            df = df.filter(self.risk_filter)
        return spread_scan(df)

    @functools.cached_property
    def historical(self) -> DataFrame:
        return historical_register(self.risk_records)

    @functools.cached_property
    def historical_with_raw(self) -> DataFrame:
        """Typed register rows that keep the raw date and score texts."""
        return register_with_raw(self.risk_records)

    @functools.cached_property
    def cells(self) -> DataFrame:
        return extract_cells(spread_scan(self.table("cell_pages")))

    @functools.cached_property
    def merged_cells(self) -> DataFrame:
        """One row per merged REST source row, values still as text."""
        return merge_cell_rows(self.cells)

    @functools.cached_property
    def api_unfiltered(self) -> DataFrame:
        return api_table(self.merged_cells, self.run_time, drop_undated=False, keep=("merge_key",))

    @functools.cached_property
    def api(self) -> DataFrame:
        return self.api_unfiltered.filter(F.col("created_at").isNotNull())

    @functools.cached_property
    def plan_sources(self) -> dict[str, DataFrame]:
        """The action-plan sources that load (REST responses, CSV lines);
        a missing one is skipped, none at all is an error."""
        from riskledger.plans.refresh import load_available

        return load_available({"rest": lambda: self.table("plan_pages"),
                               "csv": lambda: self.table("plan_csv_lines")})

    @functools.cached_property
    def plans_lineage(self) -> DataFrame:
        return action_plan_lineage(self.plan_sources.get("rest"), self.plan_sources.get("csv"))

    @functools.cached_property
    def plans(self) -> DataFrame:
        return action_plan_ingest(self.plan_sources.get("rest"), self.plan_sources.get("csv"))

    @functools.cached_property
    def candidates(self) -> DataFrame:
        """Unified rows before deduplication and the plan join."""
        return history_candidates(self.historical, self.api)

    @functools.cached_property
    def versions(self) -> DataFrame:
        """Unified rows after deduplication, before the plan join."""
        return dedup_versions(self.candidates).drop("source_row")

    @functools.cached_property
    def unified(self) -> DataFrame:
        return unified_history(self.historical, self.api, self.plans)

    @functools.cached_property
    def snapshot_versions(self) -> DataFrame:
        """The unified history with one action per plan, which is all that
        the snapshot needs of it."""
        return attach_plans(self.versions, first_actions(self.plans)).select(*UNIFIED_COLUMNS)

    @functools.cached_property
    def snapshot(self) -> DataFrame:
        """The snapshot, materialised once in the shared checkpoint folder:
        reports read it several times (rows, horizon, joins), and the
        checkpoint keeps them from re-deriving it from the raw tables."""
        snap = monthly_snapshot(self.snapshot_versions)
        if not self.materialize:
            return snap
        checkpoint_root(self.spark)
        return snap.checkpoint(eager=True)

    def status(self, direction: str = SEVERITY) -> DataFrame:
        return lifecycle_status(self.snapshot, direction)

    @functools.cached_property
    def dense(self) -> DataFrame:
        return lifecycle_dense(self.snapshot)


__all__ = ["RegisterChain", "lifecycle_dense", "lifecycle_status", "snapshot_months"]
