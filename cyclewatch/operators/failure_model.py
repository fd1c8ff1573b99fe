"""Predicting whether a job's next attempt fails, from what was known when it started.

Every feature of an attempt looks only backwards: earlier attempts of the
same job (outcome, failure streak, share of failures among the last ten and
overall), the job's error log lines in the clock hour before the start, and
the newest master and worker health checked at or before the start. The
model is a Spark ML logistic regression trained on the earlier part of the
timeline and scored on the later part, so the reported figures are held-out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewatch.functions.time import hour_of
from cyclewatch.operators.dedupe import keep_one
from cyclewatch.operators.fleet import status_at_attempt
from cyclewatch.operators.logs import log_volume_hourly
from cyclewatch.operators.retries import ATTEMPT_KEY, retry_audit
from cyclewatch.operators.scan import DEFAULT_ROWS_PER_CHUNK, ordered_scan, value_before

FEATURES = ("prev_failed", "prev_streak", "recent_fail_share", "past_fail_share",
            "prior_attempts_log", "errors_prev_hour_log", "lines_prev_hour_log",
            "master_unhealthy", "worker_unhealthy", "master_unknown", "worker_unknown")


def attempt_features(attempts: DataFrame, lines: DataFrame, probes: DataFrame,
                     recent: int = 10,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """One row per distinct attempt: ``label`` (1 = failed), started_at and the features."""
    distinct = keep_one(attempts.select(*ATTEMPT_KEY, "started_at", "ok"), ATTEMPT_KEY)
    audited = retry_audit(distinct, keep=("started_at",), rows_per_chunk=rows_per_chunk)
    indexed = ordered_scan(audited, ["source"], ["seq"], index="_i",
                           sums={"_fails": ~F.col("ok")}, rows_per_chunk=rows_per_chunk)
    prev = value_before(indexed, ["source"], "_i", 1,
                        {"ok": "_prev_ok", "failure_streak": "_prev_streak", "_fails": "_f1"})
    history = value_before(prev, ["source"], "_i", recent + 1, {"_fails": "_fk"})
    earlier = (F.col("_i") - 1).cast("double")
    window_n = F.least(earlier, F.lit(float(recent)))
    past = history.select(
        *ATTEMPT_KEY, "started_at", (~F.col("ok")).cast("int").alias("label"),
        F.coalesce((~F.col("_prev_ok")).cast("double"), F.lit(0.0)).alias("prev_failed"),
        F.coalesce(F.col("_prev_streak").cast("double"), F.lit(0.0)).alias("prev_streak"),
        F.when(window_n > 0, (F.coalesce(F.col("_f1"), F.lit(0))
                              - F.coalesce(F.col("_fk"), F.lit(0))) / window_n)
        .otherwise(F.lit(0.0)).alias("recent_fail_share"),
        F.when(earlier > 0, F.coalesce(F.col("_f1"), F.lit(0)) / earlier)
        .otherwise(F.lit(0.0)).alias("past_fail_share"),
        F.log1p(earlier).alias("prior_attempts_log"),
        (hour_of("started_at") - F.expr("INTERVAL 1 HOUR")).alias("_prev_hour"))

    hourly = log_volume_hourly(lines).select(
        "source", F.col("hour").alias("_prev_hour"), "error_lines", "lines")
    with_logs = past.join(hourly, ["source", "_prev_hour"], "left").select(
        *past.columns,
        F.log1p(F.coalesce(F.col("error_lines"), F.lit(0))).alias("errors_prev_hour_log"),
        F.log1p(F.coalesce(F.col("lines"), F.lit(0))).alias("lines_prev_hour_log"))

    health = status_at_attempt(distinct, probes, rows_per_chunk).select(
        *ATTEMPT_KEY,
        (F.col("master_status") == "unhealthy").cast("double").alias("master_unhealthy"),
        (F.col("worker_status") == "unhealthy").cast("double").alias("worker_unhealthy"),
        F.col("master_status").isNull().cast("double").alias("master_unknown"),
        F.col("worker_status").isNull().cast("double").alias("worker_unknown"))
    return (with_logs.join(health, ATTEMPT_KEY, "left").na.fill(0.0, list(FEATURES))
            .select(*ATTEMPT_KEY, "started_at", "label", *FEATURES))


def split_time(features: DataFrame, train_share: float = 0.75):
    """The start time before which attempts train: an approximate time quantile."""
    return features.agg(F.percentile_approx("started_at", train_share, 10_000)).first()[0]


def time_split(features: DataFrame, train_share: float = 0.75) -> tuple[DataFrame, DataFrame]:
    """Earlier attempts train, later ones test."""
    cut = split_time(features, train_share)
    return (features.filter(F.col("started_at") < F.lit(cut)),
            features.filter(F.col("started_at") >= F.lit(cut)))


def fit_failure_model(train: DataFrame, reg: float = 0.01):
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=reg,
                           maxIter=100),
    ])
    return pipeline.fit(train)


def score(model, data: DataFrame) -> DataFrame:
    """Adds ``p_fail`` and ``prediction`` (1 when p_fail > 0.5) to rows carrying FEATURES.

    The fitted scaler and coefficients are folded into one arithmetic column, so
    scoring stays inside whole-stage code generation and no model object is shipped
    to the tasks. A feature with zero spread scales to 0, as in the scaler itself.
    """
    scaler, lr = model.stages[1], model.stages[2]
    stds = scaler.std.toArray()
    means = scaler.mean.toArray() if scaler.getWithMean() else [0.0] * len(FEATURES)
    logit = F.lit(float(lr.intercept))
    for name, coef, std, mean in zip(FEATURES, lr.coefficients.toArray(), stds, means):
        if std > 0:
            logit = logit + (F.col(name).cast("double") - F.lit(float(mean))) * F.lit(
                float(coef / std))
    p_fail = 1.0 / (1.0 + F.exp(-logit))
    return data.withColumn("p_fail", p_fail).withColumn(
        "prediction", (F.col("p_fail") > 0.5).cast("int"))


def evaluate(model, data: DataFrame, split: str) -> DataFrame:
    """rows, failures, AUC, accuracy at 0.5, majority-class accuracy and Brier score."""
    scored = score(model, data)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p_fail",
                                        metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.sum("label").cast("bigint").alias("failures"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(F.pow(F.col("p_fail") - F.col("label"), 2)).alias("brier"),
        F.avg("label").alias("_rate"))
    return stats.select(
        F.lit(split).alias("split"), "attempts", "failures",
        F.lit(float(auc)).alias("auc"), "accuracy",
        F.greatest(F.col("_rate"), 1 - F.col("_rate")).alias("majority_accuracy"), "brier")
