"""Query entry points: each takes a session and a landing folder holding the
raw tables (``<root>/<table>.parquet``) and returns the job's DataFrame.

Parameters that a job needs beyond the tables (dates, periods, k) are
keyword arguments with documented defaults.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from riskledger.operators.pseudonyms import pseudonymize
from riskledger.operators.timeline import ORDINAL, SEVERITY
from riskledger.plans import actions, audits, followup, issues, monthly_load, periods, reconcile, refresh, reports
from riskledger.plans.history import derive_versions, history_candidates
from riskledger.plans.register import RegisterChain, lifecycle_status
from riskledger.session import work_path
from riskledger.sinks.tables import (
    overwrite_merge_schema,
    overwrite_replace_schema,
    path_exists,
    stored_table,
    write_if_nonempty,
    write_partitioned,
)
from riskledger.sources import plans as plans_source
from riskledger.sources.cells import API_COLUMNS, cell_page_errors
from riskledger.sources.register import HISTORICAL_COLUMNS


# The jobs that load a table write it under ``warehouse`` (default: a fresh
# folder) and return what is stored there.

def historical_register_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Typed register export rows with lineage, one per input row."""
    return stored_table(RegisterChain(spark, root).historical.select(*HISTORICAL_COLUMNS), "historical", warehouse)


def cell_page_ingest(spark: SparkSession, root: str, run_time=None, warehouse: str | None = None) -> DataFrame:
    """REST cell pages flattened to one wide row per source row. Failed pages
    go to the table ``api_errors``; without any row the stored table stays."""
    chain = RegisterChain(spark, root, run_time=run_time)
    warehouse = warehouse or work_path(spark, "warehouse", fresh=True)
    overwrite_replace_schema(cell_page_errors(chain.table("cell_pages")), f"{warehouse}/api_errors")
    rows, path = chain.api.select(*API_COLUMNS), f"{warehouse}/api"
    write_if_nonempty(rows, lambda found: overwrite_replace_schema(found, path))
    return spark.read.parquet(path) if path_exists(spark, path) else rows.limit(0)


def action_plan_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """REST and CSV action records merged into one cleaned table."""
    return stored_table(RegisterChain(spark, root).plans, "action_plan", warehouse)


def unified_risk_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """CSV and API risk versions, deduplicated per record version, with
    their action plans attached."""
    return stored_table(RegisterChain(spark, root).unified, "unified", warehouse, overwrite_merge_schema)


def monthly_snapshot_full(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Each record's latest version per calendar month, rated, in a table
    with a folder per month."""
    return stored_table(RegisterChain(spark, root, materialize=False).snapshot, "monthly", warehouse, write_partitioned)


def risk_lifecycle_status(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Lifecycle status per record and month (severity reading)."""
    return stored_table(RegisterChain(spark, root).status(SEVERITY), "status", warehouse, overwrite_replace_schema)


def risk_lifecycle_status_ordinal(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Lifecycle status with the legacy ordinal comparison direction."""
    return stored_table(RegisterChain(spark, root).status(ORDINAL), "status_ordinal", warehouse, overwrite_replace_schema)


def risk_lifecycle_dense_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Dense record x month timeline with carried and previous values."""
    return RegisterChain(spark, root).dense


# Reports over the snapshot and the status table.

def lifecycle_summary(spark: SparkSession, root: str, warehouse: str | None = None, clock=None) -> DataFrame:
    """Per month: new, unchanged, mitigated and deleted risks and the
    summed status weight, from the status table of a refresh run (every
    stage from the raw tables, written under ``warehouse``; a rerun with the
    same warehouse and clock resumes from the first missing stage)."""
    warehouse = warehouse or work_path(spark, "refresh", fresh=True)
    return reports.lifecycle_summary(refresh.run_refresh(spark, root, warehouse, clock=clock))


def lifecycle_by_plant(spark: SparkSession, root: str) -> DataFrame:
    """Lifecycle status counts per carried plant and month."""
    return reports.lifecycle_by_plant(RegisterChain(spark, root).status())


def lifecycle_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Plant-months whose new-risk count is far above the recent normal."""
    return reports.lifecycle_spikes(reports.lifecycle_by_plant(RegisterChain(spark, root).status()))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per month: records, critical records and shares."""
    return reports.executive_kpis(RegisterChain(spark, root).snapshot)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Records per month, plant code and risk level."""
    return reports.monthly_trend(RegisterChain(spark, root).snapshot)


def period_over_period(spark: SparkSession, root: str) -> DataFrame:
    """Records per plant code against the previous calendar month."""
    return reports.period_over_period(RegisterChain(spark, root).snapshot)


def critical_concentrations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Top k areas per plant code by critical records."""
    return reports.critical_concentrations(RegisterChain(spark, root).snapshot, k)


def risk_group_mix(spark: SparkSession, root: str) -> DataFrame:
    """Risk-level mix per safety category and month."""
    return reports.risk_group_mix(RegisterChain(spark, root).snapshot)


def record_drilldown(spark: SparkSession, root: str, plant_code=None, segment=None, area=None,
                     months=None) -> DataFrame:
    """Latest row of each record inside a slice (default: everything)."""
    return reports.record_drilldown(RegisterChain(spark, root).snapshot, plant_code, segment, area, months)


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records by plant code, segment and area with subtotals."""
    return reports.risk_distribution(RegisterChain(spark, root).snapshot)


def unplanned_critical_risks(spark: SparkSession, root: str) -> DataFrame:
    """Records critical in their latest month without a matched plan."""
    return reports.unplanned_critical_risks(RegisterChain(spark, root).snapshot)


def time_to_mitigation(spark: SparkSession, root: str) -> DataFrame:
    """Months from first critical rating to first non-critical rating."""
    return reports.time_to_mitigation(RegisterChain(spark, root).snapshot)


def region_risk_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Current critical and total records per region and unit."""
    chain = RegisterChain(spark, root)
    return reports.region_risk_rollup(chain.snapshot, chain.table("units"))


def audit_sample(spark: SparkSession, root: str, n: int = 25, seed: int = 7) -> DataFrame:
    """A seeded uniform sample of current records per plant code."""
    return reports.audit_sample(reports.record_drilldown(RegisterChain(spark, root).snapshot), n, seed)


def critical_disappearances(spark: SparkSession, root: str) -> DataFrame:
    """Critical records that disappeared without being mitigated."""
    return reports.critical_disappearances(RegisterChain(spark, root).status())


def new_critical_risks(spark: SparkSession, root: str) -> DataFrame:
    """Records that appeared or worsened into a critical level per month."""
    chain = RegisterChain(spark, root)
    return reports.new_critical_risks(chain.status(), chain.snapshot)


def level_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month risk-level transition counts and shares."""
    return reports.level_transition_matrix(RegisterChain(spark, root).dense)


def snapshot_diff(spark: SparkSession, root: str, month_a=None, month_b=None) -> DataFrame:
    """Two months compared record by record (default: the last two)."""
    return reports.snapshot_diff(RegisterChain(spark, root).dense, month_a, month_b)


def record_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """First and last month, observed months, deletions and returns."""
    chain = RegisterChain(spark, root)
    return reports.record_lifespans(chain.snapshot, chain.status())


def record_timelines(spark: SparkSession, root: str) -> DataFrame:
    """One nested row per record with its status history."""
    return reports.record_timelines(RegisterChain(spark, root).status())


def plant_monthly_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Risk counts, lifecycle movements and open/overdue actions per plant
    code and month."""
    chain = RegisterChain(spark, root)
    return reports.plant_monthly_scorecard(chain.snapshot, chain.status(), chain.plans)


# Action plans.

def workflow_state_trend(spark: SparkSession, root: str) -> DataFrame:
    """Actions per update month and workflow state."""
    return actions.workflow_state_trend(RegisterChain(spark, root).plans)


def action_progress_by_plant(spark: SparkSession, root: str) -> DataFrame:
    """Total, completed and completion rate per plant."""
    return actions.action_progress(RegisterChain(spark, root).plans, "plant")


def action_progress_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """Total, completed and completion rate per owner."""
    return actions.action_progress(RegisterChain(spark, root).plans, "owner")


def overdue_actions(spark: SparkSession, root: str, as_of=actions.DEFAULT_AS_OF) -> DataFrame:
    """Actions past due and not completed at ``as_of`` (default 2025-01-01)."""
    return actions.overdue_actions(RegisterChain(spark, root).plans, as_of)


def owner_overdue_ranking(spark: SparkSession, root: str, as_of=actions.DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """Owners ranked by overdue actions at ``as_of``."""
    return actions.owner_overdue_ranking(RegisterChain(spark, root).plans, as_of, k)


def completion_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Completed actions classified early / on time / late per plant."""
    return actions.completion_timeliness(RegisterChain(spark, root).plans)


def action_plan_upsert(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current state of each action with its number of versions, merged into
    the stored action table."""
    warehouse = warehouse or work_path(spark, "warehouse", fresh=True)
    return actions.store_action_table(RegisterChain(spark, root).plans_lineage, f"{warehouse}/actions")


def action_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Status changes of each action across deliveries."""
    return actions.action_status_changes(RegisterChain(spark, root).plans_lineage)


def plan_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Plan ids carrying several actions and the risk rows they multiply."""
    chain = RegisterChain(spark, root)
    return audits.plan_fanout(chain.plans, chain.unified)


def orphan_action_plans(spark: SparkSession, root: str) -> DataFrame:
    """Action plans no risk version refers to."""
    chain = RegisterChain(spark, root)
    return audits.orphan_action_plans(chain.plans, chain.versions)


def csv_header_mapping(spark: SparkSession, root: str) -> DataFrame:
    """How each export's headers map to the canonical action columns."""
    return plans_source.csv_header_mapping(RegisterChain(spark, root).table("plan_csv_lines"))


def plan_csv_validation(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Malformed action-plan CSV lines with the reason, as a quarantine table;
    the well-formed ones are loaded into the table ``plan_csv_validated``."""
    warehouse = warehouse or work_path(spark, "warehouse", fresh=True)
    lines = RegisterChain(spark, root).table("plan_csv_lines")
    malformed = stored_table(plans_source.validate_csv_lines(lines), "plan_csv_quarantine", warehouse, overwrite_replace_schema)
    good = lines.join(malformed.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    stored_table(plans_source.action_plan_ingest(None, good), "plan_csv_validated", warehouse)
    return malformed


# Register and REST audits.

def late_rows_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows per update month that arrived after the following month."""
    return audits.late_rows_by_month(RegisterChain(spark, root).historical)


def conflicting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions delivered twice with the same time but different content."""
    return audits.conflicting_versions(RegisterChain(spark, root).candidates)


def record_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ids that several raw plant spellings collapse into."""
    return audits.record_id_collisions(RegisterChain(spark, root).candidates)


def register_as_of(spark: SparkSession, root: str, at=audits.DEFAULT_AS_OF_INSTANT) -> DataFrame:
    """The register as known at instant ``at`` (default 2025-01-01 00:00)."""
    return audits.register_as_of(history_candidates(RegisterChain(spark, root).historical, None), at)


def register_quarantine(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Register rows set aside with their reasons, as a table."""
    return stored_table(audits.register_quarantine(RegisterChain(spark, root).historical_with_raw), "historical_quarantine", warehouse,
                  overwrite_replace_schema)


def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows, missing keys, unparseable values, duplicates."""
    chain = RegisterChain(spark, root)
    return audits.source_quality_report(chain.historical_with_raw, chain.merged_cells)


def standardize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Regional spellings mapped to canonical labels."""
    chain = RegisterChain(spark, root)
    return audits.standardize_labels(chain.risk_records, chain.table("label_aliases"))


def plant_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw plant spellings with their codes and collisions."""
    return audits.plant_code_audit(RegisterChain(spark, root).candidates)


def risk_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw risk labels with their rated level and frequency."""
    chain = RegisterChain(spark, root)
    return audits.risk_label_audit(chain.historical, chain.api)


def risk_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Score statistics per plant code and rated level."""
    return audits.risk_score_stats(RegisterChain(spark, root).versions)


def risk_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate score percentiles per plant code."""
    return audits.risk_score_quantiles(RegisterChain(spark, root).versions)


def control_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Residual versus inherent level per plant code and month."""
    return audits.control_effectiveness(RegisterChain(spark, root).versions)


def approx_distinct_records(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct records per plant code and month."""
    return audits.approx_distinct_records(RegisterChain(spark, root).candidates)


def approx_top_areas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Heaviest areas by register rows."""
    return audits.approx_top_areas(RegisterChain(spark, root).risk_records, k)


def cell_rows_extract(spark: SparkSession, root: str) -> DataFrame:
    """Ragged REST pages exploded to one row per cell."""
    return RegisterChain(spark, root).cells


def cell_header_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Header spellings per tenant with slug and frequency."""
    return audits.cell_header_inventory(RegisterChain(spark, root).cells)


def crawl_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Per crawl and tenant: pages, failures and how paging ended."""
    chain = RegisterChain(spark, root)
    return audits.crawl_health_report(chain.table("cell_pages"), chain.cells)


def api_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """REST rows delivered more than once and whether copies agree."""
    return audits.api_duplicate_rows(RegisterChain(spark, root).cells)


# Stored tables: single-month reload and the resumable refresh run.

def monthly_snapshot_reload(spark: SparkSession, root: str, cutoff=refresh.DEFAULT_CUTOFF,
                            year: int = refresh.DEFAULT_RELOAD_MONTH[0],
                            month: int = refresh.DEFAULT_RELOAD_MONTH[1]) -> DataFrame:
    """The snapshot stored from register rows loaded before ``cutoff``
    (default 2026-01-01), with month (year, month) (default 2025-12)
    reloaded from all rows; every other month stays as stored."""
    return refresh.snapshot_reload(spark, root, cutoff, year, month)


def register_refresh_run(spark: SparkSession, root: str, clock=None, period=None,
                         warehouse: str | None = None) -> DataFrame:
    """Run every stage from the raw tables to the status table, writing each
    stage's table under ``warehouse`` (default: a fresh folder under the
    checkpoint dir); rerunning with the same warehouse, clock and period
    resumes, and another clock or period starts a new run."""
    warehouse = warehouse or work_path(spark, "refresh", fresh=True)
    return refresh.run_refresh(spark, root, warehouse, clock=clock, period=period)


def risk_record_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Records linked through shared action plans, grouped into clusters."""
    from riskledger.operators.graph import record_plan_clusters

    return record_plan_clusters(RegisterChain(spark, root).versions)


# Models.

def unrated_risk_level_model(spark: SparkSession, root: str) -> DataFrame:
    """Proposed risk levels for register rows whose label gives no level,
    from a classifier trained on the rated rows (plant, area, segment, safety
    category and description words)."""
    from riskledger.plans.models import propose_levels

    return propose_levels(RegisterChain(spark, root).historical)


def action_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each open action completes late, from a classifier
    trained on completed actions."""
    from riskledger.plans.models import predict_delays

    return predict_delays(RegisterChain(spark, root).plans)


def critical_count_forecast(spark: SparkSession, root: str, horizon: int = 3) -> DataFrame:
    """Next months' critical-record counts per plant code from a linear
    trend of the recent monthly series."""
    from riskledger.plans.models import critical_count_forecast as forecast

    return forecast(RegisterChain(spark, root).snapshot, horizon)


def owner_open_actions(spark: SparkSession, root: str, as_of=actions.DEFAULT_AS_OF) -> DataFrame:
    """Open and overdue actions per owner from each action's newest version."""
    return actions.owner_open_actions(RegisterChain(spark, root).plans_lineage, as_of)


# The standing warehouse and what is read from its tables.

def monthly_load_cycle(spark: SparkSession, root: str, instants=monthly_load.DEFAULT_INSTANTS,
                       warehouse: str | None = None) -> DataFrame:
    """Loads at the given instants and one of all that is left, on one
    warehouse (default: a fresh one): what each load found and left behind."""
    return monthly_load.load_cycle(spark, root, warehouse or work_path(spark, "warehouse", fresh=True), instants)


def dashboard_dataset(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every lifecycle event with its place, category and plan progress, as a
    table of its own. Without a ``warehouse`` one is loaded first."""
    if warehouse is None:
        warehouse = work_path(spark, "warehouse", fresh=True)
        monthly_load.monthly_load(spark, root, warehouse)
    rows = followup.dashboard_dataset(monthly_load.stored_snapshot(spark, warehouse), monthly_load.stored_status(spark, warehouse),
                                      monthly_load.stored_actions(spark, warehouse))
    path = f"{warehouse}/dashboard"
    overwrite_replace_schema(rows, path)
    return spark.read.parquet(path)


def stored_table_audit(spark: SparkSession, root: str, cutoff=refresh.DEFAULT_CUTOFF, year: int = refresh.DEFAULT_RELOAD_MONTH[0],
                       month: int = refresh.DEFAULT_RELOAD_MONTH[1]) -> DataFrame:
    """Rows in which the tables stored by a single-month reload differ from a
    full computation."""
    stored = {"snapshot": refresh.snapshot_reload(spark, root, cutoff, year, month)}
    path = work_path(spark, "stored-status", fresh=True)
    overwrite_replace_schema(lifecycle_status(stored["snapshot"]), path)
    stored["status"] = spark.read.parquet(path)
    chain = RegisterChain(spark, root)
    return monthly_load.warehouse_drift(stored, {"snapshot": chain.snapshot, "status": chain.status()})


def plan_owner_workload(spark: SparkSession, root: str) -> DataFrame:
    """Open and overdue actions per owner at the end of each month."""
    return followup.plan_owner_workload(RegisterChain(spark, root).plans_lineage)


def plan_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Per finished plan, whether its records were rated less severe afterwards."""
    chain = RegisterChain(spark, root)
    return followup.plan_effectiveness(actions.action_plan_upsert(chain.plans_lineage), chain.snapshot)


def restated_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Records and critical records per month, as first reported and now."""
    return reconcile.restated_kpis(RegisterChain(spark, root).historical)


def source_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How the CSV exports and the REST source agree per plant and month."""
    chain = RegisterChain(spark, root)
    return reconcile.source_agreement(chain.historical, chain.api)


def broken_plan_references(spark: SparkSession, root: str) -> DataFrame:
    """Plan ids of the register that no action plan has as written, with the
    plans that they probably mean."""
    chain = RegisterChain(spark, root)
    return audits.broken_plan_references(chain.candidates, chain.plans)


def record_validity_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The periods during which a record's level, plan and place stayed the
    same, as a table in which any past state can be looked up."""
    return stored_table(periods.validity_periods(RegisterChain(spark, root).candidates), "validity", warehouse)


def mitigation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of critical risks not yet mitigated after each number of months,
    per plant code."""
    snapshot = RegisterChain(spark, root).snapshot
    return reports.mitigation_curve(reports.time_to_mitigation(snapshot), snapshot)


def recurring_issues(spark: SparkSession, root: str, min_records: int = 10) -> DataFrame:
    """Pairs of words that the descriptions of many records share."""
    historical = RegisterChain(spark, root).historical
    return issues.recurring_issues(derive_versions(historical, ("area", "loaded_at", "line_id", "description")), min_records)


def anonymized_dataset(spark: SparkSession, root: str, secret: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Copies of the snapshot, status and action-plan tables in which names,
    identifiers and free texts are pseudonyms; returns the action plans.

    The same ``secret`` gives the same pseudonyms again. Without one, a random
    secret is used and forgotten, so later copies do not join with these."""
    chain, secret = RegisterChain(spark, root), secret or secrets.token_hex(32)
    warehouse = warehouse or work_path(spark, "anonymized", fresh=True)
    stored_table(pseudonymize(chain.snapshot, secret), "snapshot", warehouse)
    stored_table(pseudonymize(chain.status(), secret), "status", warehouse)
    return stored_table(pseudonymize(chain.plans, secret), "action_plan", warehouse)


def plan_record_table(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The REST source's action records as sent, with every field that any
    record has, as a table (default: a fresh one)."""
    from riskledger.sources.records import load_plan_records

    return load_plan_records(RegisterChain(spark, root).table("plan_pages"), table or work_path(spark, "plan-record-table", fresh=True))
