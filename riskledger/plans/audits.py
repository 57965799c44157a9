"""Data-quality audits of the register inputs, the REST crawls and the
plan links, plus score statistics and sketches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions import clean_key, month_start, risk_level, slugify
from riskledger.operators.pick import first_per_group


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


# Register loads.

def late_rows_by_month(historical: DataFrame) -> DataFrame:
    """Per update month: rows, rows loaded after the month following it,
    first and last load and the largest load delay in whole months."""
    dated = historical.filter(F.col("update_date").isNotNull()).select(
        F.trunc("update_date", "month").alias("month_ref"), "loaded_at")
    delay = _month_index(F.col("loaded_at")) - _month_index(F.col("month_ref"))
    return dated.groupBy("month_ref").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(delay > 1).alias("late_rows"),
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"),
        F.max(delay).cast("int").alias("max_delay_months"))


def conflicting_versions(candidates: DataFrame) -> DataFrame:
    """CSV versions delivered more than once with the same update time but
    different (risk_before, risk_after, plan_id) content, with the line the
    history keeps and all line ids.

    The counts and the kept line are combinable aggregates over every
    version; line ids are gathered only for the versions found conflicting
    (a semi-join), so no array is built for the many clean versions."""
    key = ["record_id", "update_date"]
    csv = candidates.filter((F.col("data_source") == "CSV") & F.col("record_id").isNotNull()
                            & F.col("update_date").isNotNull())
    content = F.struct("risk_before", "risk_after", "plan_id")
    stats = csv.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(content).alias("variants"),
        F.max_by("line_id", F.struct(F.col("loaded_at"), F.col("line_id"))).alias("kept_line_id"))
    conflicts = stats.filter(F.col("variants") > 1)
    ids = (csv.join(conflicts.select(*key), key, "left_semi").groupBy(*key)
           .agg(F.array_sort(F.collect_list("line_id")).alias("line_ids")))
    return conflicts.join(ids, key).select("record_id", "update_date", "copies", "variants", "kept_line_id",
                                           "line_ids")


def record_id_collisions(candidates: DataFrame) -> DataFrame:
    """Cleaned record ids that several raw plant spellings collapse into."""
    from riskledger.functions import clean_key

    rows = candidates.filter(F.col("record_id").isNotNull()).withColumn("cleaned_id", clean_key("record_id"))
    agg = rows.groupBy("cleaned_id").agg(
        F.array_sort(F.collect_set("plant")).alias("raw_plants"),
        F.max(F.col("plant").isNull().cast("int")).alias("_null_plant"),
        F.count_distinct("item").alias("item_spellings"),
        F.count(F.lit(1)).alias("rows"))
    agg = agg.withColumn("plant_spellings", (F.size("raw_plants") + F.col("_null_plant")).cast("long"))
    return agg.filter(F.col("plant_spellings") > 1).select(
        "cleaned_id", "raw_plants", "plant_spellings", "item_spellings", "rows")


DEFAULT_AS_OF_INSTANT = _dt.datetime(2025, 1, 1)


def register_as_of(versions: DataFrame, at=DEFAULT_AS_OF_INSTANT) -> DataFrame:
    """Each record's latest version known at instant ``at``, updated and
    loaded by then, with the number of distinct versions known. ``versions``
    has every delivered copy: a copy delivered again after the instant must
    not hide the one known before. The pick is
    a top-1 per record (map-side reduced) and the version count a separate
    distinct count, so a record with a huge history is never gathered into
    one window."""
    t = F.lit(at).cast("timestamp")
    rows = versions.filter((F.col("update_date") <= t) & (F.col("loaded_at") <= t) & F.col("record_id").isNotNull())
    cols = ["record_id", "update_date", "loaded_at", "line_id", "risk", "plan_id", "area"]
    best = first_per_group(rows.select(*cols), ["record_id"], [
        F.col("update_date").desc(), F.col("loaded_at").desc(), F.col("line_id").desc()])
    known = rows.groupBy("record_id").agg(F.count_distinct("update_date").alias("versions_known"))
    return best.join(known, "record_id").select(*cols, "versions_known")


QUARANTINE_REASONS = ("bad_score", "bad_update_date", "item_missing", "risk_before_missing", "unrated",
                      "update_date_missing")


def register_quarantine(typed_with_raw: DataFrame) -> DataFrame:
    """Register rows the history cannot use, each with its sorted reasons.
    Input: typed register rows that keep ``raw_update_date`` and
    ``raw_risk_score``."""
    reasons = F.array(
        F.when(F.col("risk_before").isNull(), F.lit("risk_before_missing")),
        F.when(F.col("item").isNull(), F.lit("item_missing")),
        F.when(F.col("raw_update_date").isNotNull() & F.col("update_date").isNull(), F.lit("bad_update_date")),
        F.when(F.col("raw_update_date").isNull(), F.lit("update_date_missing")),
        F.when(risk_level("risk_before").isNull() & risk_level("risk_after").isNull(), F.lit("unrated")),
        F.when(F.col("raw_risk_score").isNotNull() & F.col("risk_score").isNull(), F.lit("bad_score")))
    marked = typed_with_raw.withColumn("reasons", F.array_sort(F.filter(reasons, lambda r: r.isNotNull())))
    return marked.filter(F.size("reasons") > 0).select(
        "line_id", "source_file", "reasons", "plant", "item", "raw_update_date", "raw_risk_score", "risk_before")


def _duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("dups"))


def _quality_side(rows: DataFrame, source: str, item: str, risk: str, raw_date: str, date: str,
                  raw_score: str, score: str, content: list[str], version: list[str]) -> DataFrame:
    counts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col(item).isNull()).alias("missing_item"),
        _count_if(F.col(risk).isNull()).alias("missing_risk"),
        _count_if(F.col(raw_date).isNotNull() & F.col(date).isNull()).alias("bad_date"),
        _count_if(F.col(raw_date).isNull()).alias("missing_date"),
        _count_if(F.col(raw_score).isNotNull() & F.col(score).isNull()).alias("bad_score"))
    exact = _duplicates(rows, content).withColumnRenamed("dups", "exact_duplicates")
    filled = rows.filter(F.col(version[0]).isNotNull() & F.col(version[1]).isNotNull() & F.col(version[2]).isNotNull())
    versions = _duplicates(filled, version).withColumnRenamed("dups", "duplicate_versions")
    return counts.crossJoin(exact).crossJoin(versions).select(F.lit(source).alias("source"), "*")


def source_quality_report(typed_with_raw: DataFrame, merged_cells: DataFrame) -> DataFrame:
    """Per source (CSV register rows; API rows before the date filter):
    rows, missing keys, unparseable values and duplicates. Each side is a
    global aggregate of one row, so the cross joins only combine one-row
    frames."""
    from riskledger.functions import parse_decimal_comma, parse_register_timestamp

    csv_content = ["plant", "item", "risk_before", "risk_after", "update_date", "plan_id", "saf_code",
                   "risk_score", "segment", "area", "description", "data_source"]
    csv = _quality_side(typed_with_raw, "CSV", "item", "risk_before", "raw_update_date", "update_date",
                        "raw_risk_score", "risk_score", csv_content, ["plant", "item", "update_date"])
    api = merged_cells.select(
        "source_unit", "activity", "location", "item", "risk_before", "risk_after", "plan_id", "area",
        F.col("creation_date").alias("raw_creation_date"), F.col("risk_score").alias("raw_risk_score"),
        parse_register_timestamp("creation_date").alias("created_at"),
        parse_decimal_comma("risk_score").alias("risk_score"))
    api_content = ["source_unit", "activity", "created_at", "risk_score", "location", "item", "risk_before",
                   "risk_after", "plan_id", "area"]
    api_side = _quality_side(api, "API", "item", "risk_before", "raw_creation_date", "created_at",
                             "raw_risk_score", "risk_score", api_content, ["source_unit", "item", "created_at"])
    return csv.unionByName(api_side)


# Labels and codes.

def standardize_labels(risk_records: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical plant, risk and area labels: a value whose trimmed slug
    equals an alias slug of its kind takes that alias's canonical label (the
    smallest alias id wins), anything else passes through unchanged."""
    keyed = aliases.select("kind", slugify(F.trim("alias")).alias("slug"), "alias_id", "canonical")
    w = Window.partitionBy("kind", "slug").orderBy("alias_id")
    best = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "alias_id")
    out = risk_records.select("line_id", "plant", "risk_before", "risk_after", "area")
    for column, kind in (("plant", "plant"), ("risk_before", "risk"), ("risk_after", "risk"), ("area", "area")):
        dim = best.filter(F.col("kind") == kind).select(
            F.col("slug").alias(f"_s_{column}"), F.col("canonical").alias(f"_c_{column}"))
        out = (out.withColumn(f"_k_{column}", slugify(F.trim(column)))
               .join(dim, F.col(f"_k_{column}") == F.col(f"_s_{column}"), "left")
               .withColumn(column, F.coalesce(F.col(f"_c_{column}"), F.col(column)))
               .drop(f"_k_{column}", f"_s_{column}", f"_c_{column}"))
    return out.select("line_id", "plant", "risk_before", "risk_after", "area")


def plant_code_audit(candidates: DataFrame) -> DataFrame:
    """Each raw plant spelling with its code, rows, distinct records and how
    many spellings share that code."""
    agg = candidates.groupBy("plant").agg(
        F.first("plant_code").alias("plant_code"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"))
    w = Window.partitionBy("plant_code")
    return agg.withColumn("codes_shared_by", F.count(F.lit(1)).over(w)).select(
        "plant", "plant_code", "rows", "records", "codes_shared_by")


def risk_label_audit(historical: DataFrame, api: DataFrame) -> DataFrame:
    """Each raw risk label per column with its rated level and frequency."""
    both = historical.select("risk_before", "risk_after").unionByName(api.select("risk_before", "risk_after"))
    long = both.select(F.explode(F.array(
        F.struct(F.lit("risk_before").alias("column"), F.col("risk_before").alias("label")),
        F.struct(F.lit("risk_after").alias("column"), F.col("risk_after").alias("label")))).alias("x")).select("x.*")
    return long.groupBy("column", "label").agg(F.count(F.lit(1)).alias("rows")).select(
        "column", "label", risk_level("label").alias("risk_level"), "rows")


# Scores.

def risk_score_stats(versions: DataFrame) -> DataFrame:
    """Score statistics per plant code and rated level."""
    rows = versions.filter(F.col("risk_score").isNotNull()).withColumn("risk_level", risk_level("risk"))
    return rows.groupBy("plant_code", "risk_level").agg(
        F.count(F.lit(1)).alias("rows"), F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"), F.avg("risk_score").alias("avg_score"),
        F.stddev_samp("risk_score").alias("stddev_score"))


QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def risk_score_quantiles(versions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles per plant code. ``percentile_approx``
    keeps a mergeable quantile summary per group (relative rank error about
    1/accuracy) and returns values that occur in the data."""
    rows = versions.filter(F.col("risk_score").isNotNull())
    agg = rows.groupBy("plant_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("risk_score", list(QUANTILES), accuracy).alias("_q"))
    names = ("p10", "p25", "p50", "p75", "p90")
    return agg.select("plant_code", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def control_effectiveness(versions: DataFrame) -> DataFrame:
    """Residual versus inherent level per plant code and month, over
    versions where both are rated."""
    rated = versions.select("plant_code", month_start("year_ref", "month_ref").alias("month_ref"),
                            risk_level("risk_before").alias("b"), risk_level("risk_after").alias("a"))
    rated = rated.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    return rated.groupBy("plant_code", "month_ref").agg(
        F.count(F.lit(1)).alias("rated_pairs"), _count_if(F.col("a") > F.col("b")).alias("reduced"),
        _count_if(F.col("a") == F.col("b")).alias("unchanged"), _count_if(F.col("a") < F.col("b")).alias("raised"),
        F.avg(F.col("a") - F.col("b")).alias("avg_reduction"))


def approx_distinct_records(candidates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct records per plant code and month;
    the sketch merges map-side, so no record id is shuffled."""
    rows = candidates.filter(F.col("record_id").isNotNull() & F.col("update_date").isNotNull())
    return rows.groupBy("plant_code", F.trunc("update_date", "month").alias("month_ref")).agg(
        F.approx_count_distinct("record_id", rsd).alias("approx_records"))


def approx_top_areas(risk_records: DataFrame, k: int = 10) -> DataFrame:
    """Heaviest areas by register rows. Areas are a low-cardinality
    dimension, so the per-area counts combine map-side into one small row
    per area and partition; the counts are therefore exact, well inside the
    allowed error, and the top ``k`` is a per-partition top-k merge."""
    agg = risk_records.filter(F.col("area").isNotNull()).groupBy("area").agg(F.count(F.lit(1)).alias("est_rows"))
    return agg.orderBy(F.col("est_rows").desc(), F.col("area").asc()).limit(k)


# REST crawls.

def cell_header_inventory(cells: DataFrame) -> DataFrame:
    """Every raw header spelling per tenant with its slug and frequency."""
    return cells.groupBy("source_unit", "header").agg(
        F.first("header_slug").alias("header_slug"), F.count(F.lit(1)).alias("cells"),
        F.count_distinct("batch_id", "page", "row_pos").alias("rows"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"))


def crawl_health_report(pages: DataFrame, cells: DataFrame, cap: int = 100) -> DataFrame:
    """Per crawl and tenant: pages, failures, empty pages, cells and how
    paging ended (error, complete, capped or open)."""
    body = F.trim("body")
    empty = F.col("body").isNull() | (body == "") | (body == "[]")
    agg = pages.groupBy("batch_id", "source_unit").agg(
        F.count(F.lit(1)).alias("pages"), _count_if(F.col("http_status") == 200).alias("ok_pages"),
        _count_if(F.col("http_status") != 200).alias("error_pages"),
        _count_if((F.col("http_status") == 200) & empty).alias("empty_pages"),
        F.max("page").cast("int").alias("max_page"),
        F.max_by(F.struct(F.col("http_status").alias("s"), empty.alias("e")), "page").alias("_last"))
    per_cells = cells.groupBy("batch_id", "source_unit").agg(F.count(F.lit(1)).alias("cells"))
    out = agg.join(per_cells, ["batch_id", "source_unit"], "left")
    last_status = F.col("_last.s")
    end = (F.when(last_status != 200, "error").when(F.col("_last.e"), "complete")
           .when(F.col("max_page") == cap, "capped").otherwise("open"))
    return out.select("batch_id", "source_unit", "pages", "ok_pages", "error_pages", "empty_pages", "max_page",
                      F.coalesce("cells", F.lit(0)).cast("long").alias("cells"), end.alias("end_state"),
                      last_status.cast("int").alias("last_status"))


def api_duplicate_rows(cells: DataFrame) -> DataFrame:
    """REST rows (by tenant and row id) delivered more than once, with the
    number of copies and pages and whether the copies disagree."""
    ided = cells.filter(F.col("row_id").isNotNull())
    per_slug = (ided.filter(F.col("value").isNotNull()).groupBy("source_unit", "row_id", "header_slug")
                .agg(F.count_distinct("value").alias("nv"))
                .groupBy("source_unit", "row_id").agg(F.max(F.col("nv") > 1).alias("conflicting")))
    occ = ided.groupBy("source_unit", "row_id").agg(
        F.count_distinct("batch_id", "page", "row_pos").alias("copies"),
        F.count_distinct("batch_id", "page").alias("pages"))
    dup = occ.filter(F.col("copies") > 1)
    return dup.join(per_slug, ["source_unit", "row_id"], "left").select(
        "source_unit", "row_id", "copies", "pages",
        F.coalesce("conflicting", F.lit(False)).alias("conflicting"))


# Plan links.

def plan_fanout(plans: DataFrame, unified: DataFrame) -> DataFrame:
    """Plan ids with several action rows, with the risk rows they multiply
    into in the history."""
    p = plans.filter(F.col("plan_id") != "unknown").groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("action").alias("distinct_actions"),
        F.count_distinct("plant").alias("plants"))
    p = p.filter(F.col("actions") > 1)
    r = unified.filter(F.col("join_plan_id").isNotNull()).groupBy(F.col("join_plan_id").alias("plan_id")).agg(
        F.count(F.lit(1)).alias("risk_rows"), F.count_distinct("record_id").alias("records"))
    return p.join(r, "plan_id", "left").select(
        "plan_id", "actions", "distinct_actions", "plants",
        F.coalesce("risk_rows", F.lit(0)).cast("long").alias("risk_rows"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def orphan_action_plans(plans: DataFrame, versions: DataFrame) -> DataFrame:
    """Action plans whose plan id no risk version refers to."""
    referenced = versions.filter(F.col("plan_id").isNotNull()).select("plan_id").distinct()
    p = plans.filter(F.col("plan_id") != "unknown")
    orphans = p.join(referenced, "plan_id", "left_anti")
    return orphans.groupBy("plant", "plan_id").agg(
        F.count(F.lit(1)).alias("actions"), F.max("updated_at").alias("latest_update"))


# Plan links.

def broken_plan_references(candidates: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan ids of risk rows that no action plan has as written, with the rows
    and records that use them. ``meant_plans`` are the plans whose ids are the
    same but for case, spaces and punctuation.

    Rows are counted per plan id before any join, and each plan id counts once
    however often its actions were delivered."""
    used = candidates.filter(F.col("plan_id").isNotNull()).groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("record_id").alias("records"))
    known = plans.filter(F.col("plan_id") != "unknown").select("plan_id").distinct()
    alike = known.groupBy(clean_key("plan_id").alias("cleaned")).agg(F.array_sort(F.collect_list("plan_id")).alias("meant_plans"))
    broken = used.join(known, "plan_id", "left_anti").withColumn("cleaned", clean_key("plan_id"))
    return broken.join(alike, "cleaned", "left").select(
        "plan_id", "rows", "records", F.coalesce("meant_plans", F.array().cast("array<string>")).alias("meant_plans"))
