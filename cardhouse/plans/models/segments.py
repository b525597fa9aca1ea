"""Segment active clients by behaviour using k-means on standardised features."""

from collections import defaultdict

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.functions.operations import is_reject
from cardhouse.operators.joins import join_dimension
from cardhouse.plans.fraud.holders import get_card_clients
from cardhouse.plans.models.features import (
    indicator,
    is_night,
    is_withdrawal,
    log_amount,
)
from cardhouse.runtime.scratch import materialize
from cardhouse.sources.dataset import TableSource, open_tables
from cardhouse.sources.warehouse import Warehouse
from cardhouse.tables import FACT_TRANSACTIONS, TEXT, Table

FEATURES = (
    "log_count",
    "mean_log_amt",
    "withdraw_share",
    "reject_share",
    "night_share",
)
# Segment centroids in original feature units, with the mean and standard deviation used for scaling.
SEGMENT_CENTROIDS = Table(
    "client_segment_centres",
    {
        "segment": "int",
        "feature": TEXT,
        "centre": "double",
        "mean": "double",
        "deviation": "double",
    },
)
# A feature with a standard deviation below this is constant up to rounding error and is left unscaled.
STDDEV_EPSILON = 1e-12


def build_client_features(transactions: DataFrame, tables: TableSource) -> DataFrame:
    """Compute `FEATURES` for each client with transactions, pre-aggregating by card before joining to clients."""
    row_features = {
        "mean_log_amt": log_amount(),
        "withdraw_share": indicator(is_withdrawal()),
        "reject_share": indicator(is_reject()),
        "night_share": indicator(is_night()),
    }
    sums = (F.sum(value).alias(name) for name, value in row_features.items())
    card_totals = transactions.groupBy("card_num").agg(
        F.count("*").alias("rows"), *sums
    )
    means = ((F.sum(name) / F.sum("rows")).alias(name) for name in row_features)
    by_client = (
        join_dimension(card_totals, get_card_clients(tables), "card_num")
        .where("client IS NOT NULL")
        .groupBy("client")
    )
    return by_client.agg(F.log(F.sum("rows")).alias("log_count"), *means)


def fit_segments(features: DataFrame, num_segments: int, seed: int = 1) -> DataFrame:
    """Fit k-means and return `SEGMENT_CENTROIDS` rows; too few distinct clients yield fewer than `num_segments`."""
    means, stddevs = features.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    if None in means:
        return SEGMENT_CENTROIDS.frame(features.sparkSession)
    scaling_params = list(
        zip(
            FEATURES,
            means,
            (stddev if stddev > STDDEV_EPSILON else 1.0 for stddev in stddevs),
        )
    )
    standardised = F.array(
        *((F.col(name) - mean) / stddev for name, mean, stddev in scaling_params)
    )
    feature_vectors = features.select(array_to_vector(standardised).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(feature_vectors)
    records = [
        {
            "segment": segment,
            "feature": name,
            "centre": mean + stddev * value,
            "mean": mean,
            "deviation": stddev,
        }
        for segment, centroid in enumerate(
            sorted(centroid.tolist() for centroid in model.clusterCenters())
        )
        for value, (name, mean, stddev) in zip(centroid, scaling_params)
    ]
    return SEGMENT_CENTROIDS.frame(features.sparkSession, records)


def assign_segments(features: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each client the `segment` of the nearest stored centroid; new clients do not require refitting."""
    distances = defaultdict(float)
    for row in centroids.collect():
        distances[row.segment] += (
            (F.col(row.feature) - row.centre) / row.deviation
        ) ** 2
    candidates = [
        F.struct(distance.alias("away"), F.lit(segment).alias("segment"))
        for segment, distance in distances.items()
    ]
    nearest = (
        F.array_min(F.array(*candidates))["segment"]
        if candidates
        else F.lit(None).cast("int")
    )
    return features.select("client", nearest.alias("segment"), *FEATURES)


def client_segments(
    spark: SparkSession, location: str, num_segments: int = 5, output: str | None = None
) -> DataFrame:
    """Return each active client's features and segment (numbered from least active); save centroids to `output`."""
    tables = open_tables(spark, location)
    warehouse = Warehouse.at_or_scratch(spark, output)
    features = materialize(
        build_client_features(tables.read(FACT_TRANSACTIONS), tables)
    )
    with warehouse.draft() as draft:
        draft.replace(SEGMENT_CENTROIDS, fit_segments(features, num_segments))
    return assign_segments(features, warehouse.read(SEGMENT_CENTROIDS))
