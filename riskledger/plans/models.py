"""Learned and statistical helpers over the register: proposing levels for
unrated rows, predicting late actions and forecasting critical counts.

Models are Spark ML pipelines (distributed training and scoring); the
forecast is a per-plant least-squares trend computed with ordinary
aggregations, so no series is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions import code_category, is_critical, month_start, risk_level
from riskledger.session import checkpoint_root, work_path

# Placeholder category for missing values.
_NONE = "(none)"


def _categorical(cols: list[str], features: int = 1 << 14):
    """One-hot encoding by feature hashing: no vocabulary is gathered on the
    driver, so the encoder does not grow with the number of owners, areas or
    plants."""
    out = "_".join(cols[:1]) + "_cat_vec"
    return [FeatureHasher(inputCols=cols, outputCol=out, numFeatures=features, categoricalCols=cols)], [out]


def _text(col: str, features: int = 1 << 12):
    tok = RegexTokenizer(inputCol=col, outputCol=f"{col}_tok", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol=f"{col}_tok", outputCol=f"{col}_tf", numFeatures=features)
    idf = IDF(inputCol=f"{col}_tf", outputCol=f"{col}_vec")
    return [tok, tf, idf], [f"{col}_vec"]


def _holdout(df: DataFrame, key: str, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of the key."""
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1000)) < int(share * 1000)
    return df.filter(~bucket), df.filter(bucket)


def register_features(historical: DataFrame) -> DataFrame:
    return historical.select(
        "line_id", "plant", "item", "risk_before",
        F.coalesce(F.upper(F.trim("plant")), F.lit(_NONE)).alias("plant_key"),
        F.coalesce("area", F.lit(_NONE)).alias("area_key"),
        F.coalesce("segment", F.lit(_NONE)).alias("segment_key"),
        F.coalesce(code_category("saf_code"), F.lit(_NONE)).alias("saf_key"),
        F.coalesce("description", F.lit("")).alias("description"),
        risk_level("risk_before").alias("level"))


def level_model_pipeline() -> Pipeline:
    cat, cat_cols = _categorical(["plant_key", "area_key", "segment_key", "saf_key"])
    txt, txt_cols = _text("description")
    asm = VectorAssembler(inputCols=cat_cols + txt_cols, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            maxIter=60, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=cat + txt + [asm, lr])


def train_level_model(historical: DataFrame, holdout: float = 0.2):
    """Fit the level model on rated rows; returns (model, held-out
    accuracy frame with one row)."""
    rated = register_features(historical).filter(F.col("level").isNotNull()).withColumn(
        "label", (F.col("level") - 1).cast("double"))
    train, test = _holdout(rated, "line_id", holdout)
    model = level_model_pipeline().fit(train)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                     F.count(F.lit(1)).alias("held_out"))
    return model, acc


def propose_levels(historical: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Proposed level (1 most severe .. 4) with its probability for every
    register row whose inherent label gives no level."""
    model, _ = train_level_model(historical, holdout)
    unrated = register_features(historical).filter(F.col("level").isNull())
    scored = model.transform(unrated)
    probs = vector_to_array("probability")
    return scored.select(
        "line_id", "plant", "item", F.col("area_key").alias("area"), F.col("segment_key").alias("segment"),
        "risk_before", (F.col("prediction") + 1).cast("int").alias("proposed_level"),
        F.array_max(probs).alias("confidence"))


def action_features(plans: DataFrame) -> DataFrame:
    return plans.select(
        "plant", "plan_id", "action", "owner", "status", "due_date", "completion_date",
        F.coalesce(F.upper(F.trim("plant")), F.lit(_NONE)).alias("plant_key"),
        F.coalesce("owner", F.lit(_NONE)).alias("owner_key"),
        F.coalesce("objective", F.lit(_NONE)).alias("objective_key"),
        F.coalesce("action", F.lit(_NONE)).alias("action_key"),
        F.coalesce(F.month("due_date").cast("string"), F.lit(_NONE)).alias("due_month_key"),
        F.coalesce("data_source", F.lit(_NONE)).alias("source_key"))


def delay_pipeline() -> Pipeline:
    cat, cols = _categorical(["plant_key", "owner_key", "objective_key", "action_key", "due_month_key", "source_key"])
    asm = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.01)
    return Pipeline(stages=cat + [asm, lr])


def _late_label(df: DataFrame) -> DataFrame:
    late = F.to_date("completion_date") > F.to_date("due_date")
    return df.withColumn("label", late.cast("double"))


def train_delay_model(plans: DataFrame, holdout: float = 0.2):
    """Fit on completed actions (both dates known); returns (model,
    held-out accuracy frame)."""
    done = _late_label(action_features(plans).filter(F.col("due_date").isNotNull()
                                                     & F.col("completion_date").isNotNull()))
    done = done.withColumn("_k", F.concat_ws("|", "plan_id", "action", "owner", F.col("due_date").cast("string")))
    # Stored first: the tasks of the fit then read feature rows and carry no
    # part of the plan that parses the sources.
    checkpoint_root(plans.sparkSession)
    train, test = _holdout(done.checkpoint(), "_k", holdout)
    # A stored model comes back without its training summary. That of a binary
    # model holds the session, which cannot be sent to tasks once any job has
    # observed metrics.
    path = work_path(plans.sparkSession, "delay-model", fresh=True)
    delay_pipeline().fit(train).write().save(path)
    model = PipelineModel.load(path)
    acc = model.transform(test).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("held_out"))
    return model, acc


def predict_delays(plans: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Probability that each open action (not completed, not cancelled, due
    date known) completes after its due date."""
    model, _ = train_delay_model(plans, holdout)
    status = F.coalesce(F.col("status"), F.lit(""))
    open_ = action_features(plans).filter(
        F.col("completion_date").isNull() & F.col("due_date").isNotNull()
        & ~status.startswith("Completed") & (status != "Cancelled"))
    scored = model.transform(open_)
    p_late = vector_to_array("probability")[1]
    return scored.select("plant", "plan_id", "action", "owner", "status", "due_date",
                         p_late.alias("late_probability"), (p_late >= 0.5).alias("predicted_late"))


def critical_count_forecast(snapshot: DataFrame, horizon: int = 3) -> DataFrame:
    """Next ``horizon`` months of critical records per plant code from a
    least-squares linear trend over the whole zero-filled monthly series
    (never below zero)."""
    month = month_start("year_ref", "month_ref")
    counts = snapshot.groupBy("plant_code", month.alias("month_ref")).agg(
        F.count_if(is_critical("risk_level")).cast("long").alias("critical"))
    last = counts.agg(F.max("month_ref").alias("last"))
    firsts = counts.groupBy("plant_code").agg(F.min("month_ref").alias("first")).crossJoin(F.broadcast(last))
    grid = firsts.select("plant_code", "last", F.explode(F.sequence(
        "first", "last", F.expr("interval 1 month"))).alias("month_ref"))
    series = grid.join(counts, ["plant_code", "month_ref"], "left").withColumn(
        "y", F.coalesce("critical", F.lit(0)).cast("double"))
    t = (F.year("month_ref") * 12 + F.month("month_ref")) - (F.year("last") * 12 + F.month("last"))
    series = series.withColumn("t", t.cast("double"))
    fit = series.groupBy("plant_code", "last").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cov"), F.var_pop("t").alias("var"),
        F.max_by("y", "t").alias("last_actual"))
    fit = fit.withColumn("slope", F.when(F.col("var") > 0, F.col("cov") / F.col("var")).otherwise(F.lit(0.0)))
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mt"))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    w = Window.partitionBy("plant_code").orderBy("step")
    return steps.select(
        "plant_code", F.add_months("last", F.col("step")).alias("month_ref"), F.col("step").cast("int"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("step")).alias("forecast"),
        F.col("slope").alias("trend_per_month"), F.col("n").cast("int").alias("history_months"),
        F.first("last_actual").over(w).alias("last_actual"))
