"""Words that the descriptions of many risks share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions import is_critical, risk_level
from riskledger.functions.text import strip_accents
from riskledger.operators.pick import first_per_group
from riskledger.plans.history import snapshot_candidates
from riskledger.session import checkpoint_root


def described_records(versions: DataFrame) -> DataFrame:
    """``record_id, critical, area, words`` of each record's newest version;
    case, accents and repeated words do not matter."""
    newest = first_per_group(snapshot_candidates(versions), ["record_id"], [
        F.col(c).desc_nulls_last() for c in ("update_date", "loaded_at", "line_id")])
    words = F.regexp_extract_all(strip_accents(F.lower("description")), F.lit("[a-z0-9]+"), F.lit(0))
    return newest.select("record_id", F.coalesce(is_critical(risk_level("risk")), F.lit(False)).alias("critical"), "area",
                         F.array_distinct(words).alias("words"))


def recurring_issues(versions: DataFrame, min_records: int = 10) -> DataFrame:
    """Pairs of words that at least ``min_records`` records share, with their
    lift: how much more often they meet than if they were independent.

    Only words of that many records can form such a pair, so all others go
    before pairs are made. Pairs are counted where they arise and then added
    up."""
    checkpoint_root(versions.sparkSession)
    records = described_records(versions).checkpoint()  # read three times
    each = records.select("record_id", "critical", "area", F.explode("words").alias("word"))
    common = each.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_records)
    kept = each.join(common, "word").groupBy("record_id").agg(
        F.first("critical").alias("critical"), F.first("area").alias("area"), F.array_sort(F.collect_list(F.struct("word", "n"))).alias("words"))
    # Exploding twice makes one pair at a time, however long a description is.
    firsts = kept.select("critical", "area", "words", F.posexplode("words").alias("i", "a"))
    pairs = firsts.select("critical", "area", "a", F.explode(F.slice("words", F.col("i") + 2, F.size("words"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("critical").alias("critical"), F.count_distinct("area").alias("areas"))
    total = records.agg(F.count(F.lit(1)).alias("total"))  # one row
    lift = F.col("records").cast("double") * F.col("total") / (F.col("a.n").cast("double") * F.col("b.n"))
    return counts.filter(F.col("records") >= min_records).crossJoin(F.broadcast(total)).select(
        F.col("a.word").alias("word_a"), F.col("b.word").alias("word_b"), "records", "critical", "areas", lift.alias("lift"))
