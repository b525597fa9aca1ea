"""Predict fraud probability with a logistic regression trained on reviewed transactions.

Features are point-in-time correct: they use only the transaction and its card's history up to that
timestamp. Ids and labels are excluded, so a score could have been computed at transaction time.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import tables as T
from cardhouse.functions.operations import is_reject
from cardhouse.functions.times import DAY, HOUR, midnight, moment
from cardhouse.operators.sliding import TrailingWindow, trailing_measures
from cardhouse.plans.defaults import SCORING_START
from cardhouse.plans.fraud.holders import build_timeline, with_city
from cardhouse.plans.models.features import (
    FIXED_POINT_SCALE,
    to_fixed_point,
    indicator,
    is_night,
    is_withdrawal,
    log_amount,
)
from cardhouse.runtime.scratch import materialize
from cardhouse.sources.dataset import TableSource, open_tables
from cardhouse.sources.warehouse import Warehouse

FRAUD_MODEL = T.Table("fraud_score_weights", {"feature": T.TEXT, "weight": "double"})
INTERCEPT = "intercept"
BASELINE_WINDOW = 30 * DAY


def feature_columns() -> dict[str, Column]:
    has_amount = F.isnotnull("amt")
    # Exclude the last hour from the baseline so that a burst of fraud is not compared against itself.
    baseline_count = F.expr("priced_habit - priced_1h")
    baseline_mean = F.try_divide(
        F.expr("level_habit - level_1h") / FIXED_POINT_SCALE, baseline_count
    )
    deviation = F.when(
        has_amount & (baseline_count > 0),
        (log_amount() - baseline_mean) * baseline_count / (baseline_count + 1),
    ).otherwise(0)
    return {
        "log_amount": log_amount(),
        "no_amount": indicator(~has_amount),
        "above_habit": F.greatest(deviation, F.lit(0)),
        "below_habit": F.least(deviation, F.lit(0)),
        "no_habit": indicator(baseline_count == 0),
        "log_habit_rows": F.log1p(baseline_count),
        "log_count_1h": F.log("count_1h"),
        "reject_share_1h": F.expr("rejects_1h / count_1h"),
        "earlier_rejects_1h": F.expr("least(rejects_1h - rejected, 3)"),
        "two_cities_1h": indicator(F.col("cities_1h") == 2),
        "many_cities_1h": indicator(F.col("cities_1h") > 2),
        "is_rejected": F.col("rejected"),
        "is_night": indicator(is_night()),
        "is_withdrawal": indicator(is_withdrawal()),
        "no_city": indicator(F.isnull("city")),
    }


def build_transaction_features(
    transactions: DataFrame, tables: TableSource
) -> DataFrame:
    """Return the id, timestamp, label and `feature_columns` for every transaction with a non-null timestamp."""
    events = with_city(
        transactions.where("trans_date IS NOT NULL"), tables
    ).withColumns(
        {
            "_alone": F.when(F.isnull("card_num"), F.col("trans_id")),
            "one": F.lit(1),
            "rejected": indicator(is_reject()),
            "priced": indicator(F.isnotnull("amt")),
            "level": to_fixed_point(log_amount()),
        }
    )
    rolling_sums = {
        "count_1h": TrailingWindow("one", HOUR),
        "rejects_1h": TrailingWindow("rejected", HOUR),
    }
    for column in ("priced", "level"):
        rolling_sums |= {
            f"{column}_1h": TrailingWindow(column, HOUR),
            f"{column}_habit": TrailingWindow(column, BASELINE_WINDOW),
        }
    rolling_stats = trailing_measures(
        build_timeline(events, "card_num", "_alone"),
        [
            "trans_id",
            "trans_date",
            "fraud_label",
            "amt",
            "oper_type",
            "city",
            "rejected",
        ],
        rolling_sums,
        distinct={"cities_1h": TrailingWindow("city", HOUR)},
    )
    features = (
        column.cast("double").alias(name) for name, column in feature_columns().items()
    )
    return rolling_stats.select("trans_id", "trans_date", "fraud_label", *features)


def fit(features: DataFrame) -> DataFrame:
    """Fit weights on the labelled rows. If a class is missing, fit only an intercept from the smoothed fraud rate."""
    feature_names = [
        name for name in features.columns if name not in T.FACT_TRANSACTIONS.columns
    ]
    labelled = features.where("fraud_label IS NOT NULL")
    class_counts = dict(labelled.groupBy("fraud_label").count().collect())
    if len(class_counts) < 2:
        weights = {
            INTERCEPT: math.log(
                (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
            )
        }
    else:
        training_data = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(labelled)
        estimator = LogisticRegression(regParam=0.002, maxIter=30, tol=1e-5)
        model = estimator.fit(
            training_data.selectExpr("features", "double(fraud_label) AS label")
        )
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_names, model.coefficients)),
        }
    # Round the weights, since the last digits depend on the order in which task gradients are aggregated.
    records = [
        {"feature": name, "weight": float(f"{weight:.5f}")}
        for name, weight in weights.items()
    ]
    return FRAUD_MODEL.frame(features.sparkSession, records)


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    weights = dict(model.collect())
    log_odds = sum(
        (
            F.col(name) * weight
            for name, weight in sorted(weights.items())
            if name != INTERCEPT
        ),
        F.lit(0.0),
    )
    return features.select(
        "trans_id",
        "trans_date",
        (1 / (1 + F.exp(-log_odds - weights[INTERCEPT]))).alias("score"),
    )


def fraud_score_model(
    spark: SparkSession,
    location: str,
    start: date = SCORING_START,
    output: str | None = None,
) -> DataFrame:
    """Train on labelled rows before `start`, save the model to `output` and score transactions from `start` on."""
    tables = open_tables(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    in_scoring_period = F.col("trans_date") >= moment(midnight(start))
    features = build_transaction_features(tables.read(T.FACT_TRANSACTIONS), tables)
    features = materialize(
        features.where(in_scoring_period | F.isnotnull("fraud_label"))
    )
    with warehouse.draft() as draft:
        draft.replace(FRAUD_MODEL, fit(features.where(~in_scoring_period)))
    return score(features.where(in_scoring_period), warehouse.read(FRAUD_MODEL))
