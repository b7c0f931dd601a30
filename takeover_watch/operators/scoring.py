"""Learned and unsupervised takeover scores per account-day.

Both scorers start from the same per account-day activity features, one
grouped aggregation over silver. The supervised score is a logistic
regression fitted with Spark ML on the current verdicts of takeover cases
(training is a distributed tree aggregation; no data is collected). The
unsupervised score is a robust z-score against each day's median and median
absolute deviation, found with bounded ``percentile_approx`` sketches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from takeover_watch.config import SUCCESS_LABEL, UNKNOWN_USER_LABEL, WRONG_PASSWORD_LABEL
from takeover_watch.operators.cases import labelled_pairs
from takeover_watch.workspace import ensure_checkpoint_dir

# Raw activity counts per account-day; the model sees log(1 + count) of each.
ACTIVITY_COUNTS = ("attempts", "successes", "wrong_passwords", "unknown_users", "devices", "networks",
                   "passwords", "transaction_devices", "app_versions", "locations")
FEATURES = tuple(f"log_{c}" for c in ACTIVITY_COUNTS)


def _is(col: str, value: str):
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def activity(silver: DataFrame) -> DataFrame:
    """Activity counts per (UID, DAT_REF) for non-NULL accounts."""
    c = F.col
    pair = F.when(c("LATITUDE").isNotNull() & c("LONGITUDE").isNotNull(), F.array(c("LATITUDE"), c("LONGITUDE")))
    return (silver.where(c("UID").isNotNull()).groupBy("UID", "DAT_REF").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_is("ERROR_INF", SUCCESS_LABEL)).alias("successes"),
        F.count_if(_is("ERROR_INF", WRONG_PASSWORD_LABEL)).alias("wrong_passwords"),
        F.count_if(_is("ERROR_INF", UNKNOWN_USER_LABEL)).alias("unknown_users"),
        F.count_distinct("IMEI").alias("devices"),
        F.count_distinct("NETWORK").alias("networks"),
        F.count_distinct("PASSWORD").alias("passwords"),
        F.count_distinct(F.when(c("TRANSACTION"), c("IMEI"))).alias("transaction_devices"),
        F.count_distinct("APP_VERSION").alias("app_versions"),
        F.count_distinct(pair).alias("locations")))


def with_log_features(df: DataFrame) -> DataFrame:
    """Adds log(1 + count) of every activity count, a missing count being 0 (no activity)."""
    return df.select("*", *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(f"log_{c}")
                            for c in ACTIVITY_COUNTS])


def case_labels(cases: DataFrame) -> DataFrame:
    """(UID, DAT_REF, label) of every labelled account-day: 1.0 if a current verdict confirms."""
    return labelled_pairs(cases).select(F.col("uid").alias("UID"), F.col("dat_ref").alias("DAT_REF"),
                                        F.col("positive").cast("double").alias("label"))


def fit_takeover_model(train: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Scaled logistic regression on the log features; ``train`` needs the features and ``label``."""
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=200)]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``score``, the model's probability of takeover."""
    out = model.transform(rows)
    return out.withColumn("score", vector_to_array(F.col("probability"))[1]).drop("raw", "features",
                                                                                  "rawPrediction",
                                                                                  "probability", "prediction")


def held_out_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``score`` on labelled rows, None without both classes."""
    classes = scored.where(F.col("label").isNotNull()).select("label").distinct().count()
    if classes < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(scored.where(F.col("label").isNotNull())))


def takeover_scores(silver: DataFrame, cases: DataFrame, split_day: str = "2024-11-11"):
    """(scores, model, held-out AUC): a score for every active account-day and held-out labelled pair.

    Training uses labelled pairs before ``split_day``; labels never enter the
    features. Account-days without silver rows have all counts 0.
    """
    c = F.col
    ensure_checkpoint_dir(silver.sparkSession)
    # Training, evaluation and scoring all read the account-day activity; compute it once.
    act = activity(silver).checkpoint()
    labels = case_labels(cases)
    labelled = with_log_features(labels.join(act, ["UID", "DAT_REF"], "left"))
    model = fit_takeover_model(labelled.where(c("DAT_REF") < split_day))
    held = labelled.where(c("DAT_REF") >= split_day)
    auc = held_out_auc(score(model, held))
    population = (act.select("UID", "DAT_REF")
                  .unionByName(held.select("UID", "DAT_REF")).distinct())
    rows = with_log_features(population.join(act, ["UID", "DAT_REF"], "left"))
    return score(model, rows).select("UID", "DAT_REF", "score"), model, auc


def anomaly_scores(silver: DataFrame, floor: float = 0.5, accuracy: int = 10_000) -> DataFrame:
    """Robust z-score per account-day: the largest (log count - day median) / (1.4826 MAD) over features.

    The scale is at least ``floor`` (in log units), so a feature that barely
    varies in a day cannot make tiny differences look extreme. Only values
    above the median count. ``top_feature`` names the feature behind the score.
    """
    c = F.col
    feats = ["attempts", "wrong_passwords", "devices", "passwords", "locations", "networks"]
    ensure_checkpoint_dir(silver.sparkSession)
    # Three passes read the account-day features; compute them once.
    f = with_log_features(activity(silver)).checkpoint()
    med = f.groupBy("DAT_REF").agg(*[F.percentile_approx(f"log_{x}", 0.5, accuracy).alias(f"m_{x}")
                                      for x in feats])
    dev = f.join(med, "DAT_REF")
    mad = dev.groupBy("DAT_REF").agg(*[
        F.percentile_approx(F.abs(c(f"log_{x}") - c(f"m_{x}")), 0.5, accuracy).alias(f"d_{x}") for x in feats])
    z = dev.join(mad, "DAT_REF").select(
        "UID", "DAT_REF", *feats,
        *[(F.greatest(c(f"log_{x}") - c(f"m_{x}"), F.lit(0.0))
           / F.greatest(F.lit(1.4826) * c(f"d_{x}"), F.lit(floor))).alias(f"z_{x}") for x in feats])
    best = F.greatest(*[F.struct(c(f"z_{x}").alias("z"), F.lit(x).alias("feature")) for x in feats])
    return z.select("UID", "DAT_REF", *[c(x).cast("long").alias(x) for x in feats],
                    best["z"].alias("score"), best["feature"].alias("top_feature"))
