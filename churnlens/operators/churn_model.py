"""Churn scoring with a random forest, and held-out evaluation.

Training and scoring are distributed jobs; the driver holds only class counts
and the trees.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.conform import latest_customer_snapshot
from churnlens.operators.features import customer_features, point_in_time_inputs, risk_bucket
from churnlens.operators.forest import Forest, fit
from churnlens.session import materialize
from churnlens.sources.versions import commit_version, current_version, next_version

CHURN_STATES = ("discounted_to_churn", "active_to_churn")

# Model inputs, in order; nulls count as 0.
MODEL_FEATURES = (
    "customer_tenure_months",
    "monthly_recurring_revenue",
    "discount_intensity_index",
    "contributed_margin_monthly",
    "invoice_count",
    "avg_invoice_amount",
    "max_discount_percent",
)


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 200
    seed: int = 42
    min_instances_per_node: int = 5
    max_depth: int = 10
    max_bins: int = 32


def churn_label(state: Column) -> Column:
    return state.isin(*CHURN_STATES).cast("double")


def model_frame(features: DataFrame) -> DataFrame:
    """Label and null-filled model inputs, one row per customer."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MODEL_FEATURES]
    return features.select("customer_id", churn_label(F.col("state_transition")).alias("label"), *cols)


def fit_forest(frame: DataFrame, params: ForestParams = ForestParams()) -> tuple[Forest | None, float | None]:
    """Fit the forest, or return the constant class probability for one-class input."""
    counts = {r["label"]: r["n"] for r in frame.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return None, float(next(iter(counts), 0.0))
    # Both classes weigh the same: N / (2 x class count) for each row.
    weights = [sum(counts.values()) / (2.0 * counts[label]) for label in (0.0, 1.0)]
    grown = params.num_trees, params.max_depth, params.max_bins, params.min_instances_per_node, params.seed
    return fit(frame, "customer_id", "label", MODEL_FEATURES, weights, *grown), None


def data_version(frame: DataFrame, params: ForestParams) -> str:
    """A name for the rows of ``frame``, in whatever order, together with the way a forest is fitted to them.

    Sums of the same amounts can differ in their last digits, so only six decimals count.
    """
    row = F.xxhash64("customer_id", "label", *[F.round(c, 6) for c in MODEL_FEATURES])
    figures = frame.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()
    return hashlib.sha256(repr((*figures, params, MODEL_FEATURES)).encode()).hexdigest()[:32]


def fit_once(frame: DataFrame, params: ForestParams, store: str):
    """``fit_forest``, but a forest fitted to the same data before is read from ``store``, and a new one added to it."""
    spark, root = frame.sparkSession, f"{store.rstrip('/')}/data={data_version(frame, params)}"
    if found := current_version(spark, root):
        return Forest.load(spark, f"{found}/forest"), None
    model, constant = fit_forest(frame, params)
    if model is not None:
        version = next_version(spark, root)
        model.save(spark, f"{version}/forest")
        commit_version(spark, version)
    return model, constant


def score_frame(model: Forest | None, constant: float | None, frame: DataFrame) -> DataFrame:
    """Churn probability for every row of ``frame``."""
    return frame.withColumn("churn_probability", F.lit(float(constant)) if model is None else model.column(MODEL_FEATURES))


def churn_scores(
    features: DataFrame,
    model_version: str = "rf-balanced-v1",
    run_at: dt.datetime = dt.datetime(2024, 12, 31),
    params: ForestParams = ForestParams(),
    store: str | None = None,
) -> DataFrame:
    """Train on the customer features and score the same customers (in sample).

    With a folder ``store`` the same data is trained on only once.
    """
    # Counting, fitting and scoring all read the frame: compute it once.
    frame = materialize(model_frame(features), "churn-model-frame")
    model, constant = fit_once(frame, params, store) if store else fit_forest(frame, params)
    scored = score_frame(model, constant, frame)
    return scored.select(
        "customer_id",
        "churn_probability",
        risk_bucket(F.col("churn_probability")).alias("risk_bucket"),
        (1 - F.col("label")).cast("bigint").alias("is_active_customer"),
        F.lit(model_version).alias("model_version"),
        F.lit(run_at).cast("timestamp").alias("model_run_at"),
    )


def holdout_split(customer_id: Column) -> Column:
    """Held out: the MD5 of the customer id starts with 0, 1, 2 or 3 (about a quarter)."""
    return F.substring(F.md5(customer_id), 1, 1).isin("0", "1", "2", "3")


def area_under_roc(scored: DataFrame, churners: int, customers: int) -> float | None:
    """Exact area under the ROC curve (ties between the classes count half); None without both classes."""
    if not 0 < churners < customers:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored))


def holdout_evaluation(features: DataFrame, params: ForestParams = ForestParams()) -> DataFrame:
    """Train on three quarters of the customers; AUC and Brier score on the rest."""
    frame = materialize(model_frame(features).withColumn("_held", holdout_split(F.col("customer_id"))), "holdout-frame")
    train = frame.where(~F.col("_held")).drop("_held")
    hold = frame.where(F.col("_held")).drop("_held")
    model, constant = fit_forest(train, params)
    scored = materialize(score_frame(model, constant, hold).select("label", "churn_probability"), "holdout-scores")
    stats = scored.agg(
        F.count(F.lit(1)).alias("holdout_size"),
        F.sum("label").cast("bigint").alias("holdout_churners"),
        F.avg((F.col("churn_probability") - F.col("label")) ** 2).alias("brier"),
    ).first()
    auc = area_under_roc(scored, stats["holdout_churners"] or 0, stats["holdout_size"])
    spark = features.sparkSession
    train_size = train.count()
    return spark.createDataFrame(
        [(train_size, stats["holdout_size"], stats["holdout_churners"] or 0, auc, stats["brier"])],
        "train_size bigint, holdout_size bigint, holdout_churners bigint, auc double, brier double",
    )


def churned_soon(snapshot: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Customers of ``snapshot`` who churned after ``as_of``, within ``days``."""
    until = as_of + dt.timedelta(days=days)
    return snapshot.where((F.col("churn_ts") > F.lit(as_of)) & (F.col("churn_ts") <= F.lit(until))).select("customer_id")


def churn_backtest(
    customers: DataFrame,
    promotions: DataFrame,
    billing: DataFrame,
    dates: Sequence[dt.datetime],
    days: int = 60,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """How well churn within ``days`` was foreseeable at each of ``dates`` but the first.

    Takes the conformed feeds.  The model of a date learns from the customers
    active at the date before, and from what had been loaded by its own date;
    it is tested on the customers then active, against all loads.
    """

    def active(as_of: dt.datetime) -> DataFrame:
        features = customer_features(*point_in_time_inputs(customers, promotions, billing, as_of), as_of)
        return materialize(model_frame(features.where(~F.col("is_churned"))).drop("label"), "backtest")

    def labelled(frame: DataFrame, churners: DataFrame) -> DataFrame:
        marks = churners.withColumn("label", F.lit(1.0))
        return materialize(frame.join(marks, "customer_id", "left").fillna(0.0, ["label"]), "backtest")

    frames, latest, rows = {date: active(date) for date in dates}, latest_customer_snapshot(customers), []
    for before, date in pairwise(dates):
        known = latest_customer_snapshot(customers.where(F.col("ingested_at_utc") <= F.lit(date)))
        train = labelled(frames[before], churned_soon(known, before, days))
        test = labelled(frames[date], churned_soon(latest, date, days))
        size = test.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).cast("long").alias("churners")).first()
        scored = materialize(score_frame(*fit_forest(train, params), test).select("label", "churn_probability"), "backtest-scores")
        auc = area_under_roc(scored, size["churners"], size["n"])
        rows.append((date.date(), train.count(), size["n"], size["churners"], auc))
    return customers.sparkSession.createDataFrame(
        rows, "observation_date date, train_customers long, active_customers long, churners long, auc double"
    )
