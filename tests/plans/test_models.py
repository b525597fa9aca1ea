"""Tests for the ML jobs: model quality on held-out data and absence of data leakage."""

import math
from datetime import datetime
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from cardhouse import tables as T
from cardhouse.functions.times import midnight
from cardhouse.plans.defaults import FORECAST_START, SCORING_START
from cardhouse.plans.models.anomaly import transaction_anomaly_score
from cardhouse.plans.models.forecast import city_volume_forecast
from cardhouse.plans.models.fraud_score import (
    FRAUD_MODEL,
    feature_columns,
    fraud_score_model,
)
from cardhouse.plans.models.segments import FEATURES, SEGMENT_CENTROIDS, client_segments
from tests.support.rows import read_tables, collect_rows, collect_values, write_tables
from tests.support.rules_by_hand import (
    group_rows,
    get_enriched_transactions,
    index_dimensions,
    enrich_with_cardholder,
)


def get_labeled_scores(scores_df, input_dir):
    """Return the scores and fraud labels of the scored transactions that have a label."""
    labels = pd.read_parquet(
        f"{input_dir}/fact_transactions.parquet", columns=["trans_id", "fraud_label"]
    ).dropna()
    labeled_scores = scores_df.toArrow().to_pandas().merge(labels)
    return labeled_scores["score"], labeled_scores["fraud_label"].astype(bool)


def area_under_roc(scores, is_fraud):
    n_positive = is_fraud.sum()
    n_negative = (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def write_with_modified_facts(input_dir, output_dir, transform):
    tables = read_tables(input_dir)
    return write_tables(
        output_dir,
        tables | {T.FACT_TRANSACTIONS: transform(tables[T.FACT_TRANSACTIONS])},
    )


class TestFraudScore:
    def test_holdout_scores_meet_auc_threshold_and_match_fraud_rate(
        self, spark, data_dir, warehouse
    ):
        input_dir = str(data_dir / "sf0.1")
        scores, is_fraud = get_labeled_scores(
            fraud_score_model(spark, input_dir, output=warehouse.root), input_dir
        )

        assert area_under_roc(scores, is_fraud) >= 0.85
        assert scores.mean() == pytest.approx(is_fraud.mean(), abs=0.05)
        assert set(collect_values(warehouse.read(FRAUD_MODEL), "feature")) == {
            "intercept",
            *feature_columns(),
        }

    def test_no_leakage_from_future_rows_holdout_labels_or_ids(
        self, spark, awkward, tmp_path
    ):
        start = midnight(SCORING_START)
        cutoff = datetime(2024, 2, 15)

        def perturb_facts(facts):
            return [
                row
                | {"trans_id": row["trans_id"][::-1]}
                | ({"fraud_label": True} if timestamp >= start else {})
                for row in facts
                if (timestamp := row["trans_date"]) and timestamp <= cutoff
            ]

        scores = dict(
            collect_rows(fraud_score_model(spark, awkward), "trans_id", "score")
        )
        perturbed_scores = collect_rows(
            fraud_score_model(
                spark, write_with_modified_facts(awkward, tmp_path, perturb_facts)
            ),
            "trans_id",
            "score",
        )

        holdout_rows = (
            row
            for row in get_enriched_transactions(read_tables(awkward))
            if row["trans_date"] >= start
        )
        assert scores.keys() == {row["trans_id"] for row in holdout_rows}
        assert all(0 <= score <= 1 for score in scores.values())
        assert perturbed_scores and all(
            scores[key[::-1]] == score for key, score in perturbed_scores
        )


class TestAnomalyScore:
    def test_scores_meet_auc_threshold(self, spark, data_dir):
        input_dir = str(data_dir / "sf0.1")
        assert (
            area_under_roc(
                *get_labeled_scores(
                    transaction_anomaly_score(spark, input_dir), input_dir
                )
            )
            >= 0.75
        )

    def test_scores_are_finite_and_independent_of_labels_ids_and_row_order(
        self, spark, awkward, tmp_path
    ):
        def perturb_facts(facts):
            return [
                row | {"trans_id": row["trans_id"][::-1], "fraud_label": None}
                for row in reversed(facts)
            ]

        scores = dict(
            collect_rows(transaction_anomaly_score(spark, awkward), "trans_id", "score")
        )
        perturbed_df = transaction_anomaly_score(
            spark, write_with_modified_facts(awkward, tmp_path, perturb_facts)
        )

        assert scores.keys() == {
            row["trans_id"]
            for row in get_enriched_transactions(read_tables(awkward))
            if row["card_num"]
        }
        assert all(map(math.isfinite, scores.values()))
        assert {
            key[::-1]: score
            for key, score in collect_rows(perturbed_df, "trans_id", "score")
        } == scores


class TestSegments:
    @pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
    def test_finds_five_compact_clusters(self, spark, data_dir, warehouse, scale):
        clients = (
            client_segments(spark, str(data_dir / scale), output=warehouse.root)
            .toArrow()
            .to_pandas()
        )
        points = clients[list(FEATURES)]
        points = (points - points.mean()) / points.std(ddof=0)
        centroids = points.groupby(clients["segment"]).mean()
        distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )

        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (distances.argmin(axis=1) == clients["segment"]).mean() >= 0.95
        assert (
            distances[np.arange(len(points)), clients["segment"]].sum()
            <= 0.6 * (points.to_numpy() ** 2).sum()
        )
        assert warehouse.read(SEGMENT_CENTROIDS).count() == 5 * len(FEATURES)

    def test_nulls_count_only_in_feature_denominators(self, spark, awkward):
        tables = read_tables(awkward)
        dimensions = index_dimensions(tables)
        by_client = group_rows(
            (
                enrich_with_cardholder(row, dimensions, {})
                for row in tables[T.FACT_TRANSACTIONS]
            ),
            "client",
        )
        result = collect_rows(client_segments(spark, awkward), "client", *FEATURES)

        assert [client for client, *_ in result] == sorted(by_client.keys() - {None})
        for client, *features in result:
            rows = by_client[client]
            assert features == pytest.approx(
                [
                    math.log(len(rows)),
                    fmean(math.log1p(abs(row["amt"] or 0)) for row in rows),
                    fmean(row["oper_type"] == "WITHDRAW" for row in rows),
                    fmean(row["oper_result"] == "REJECT" for row in rows),
                    fmean(
                        row["trans_date"] is not None and row["trans_date"].hour < 6
                        for row in rows
                    ),
                ]
            )


class TestForecast:
    def test_outperforms_training_mean_baseline(self, spark, data_dir):
        forecasts = (
            city_volume_forecast(spark, str(data_dir / "sf0.1")).toArrow().to_pandas()
        )
        errors = {
            name: (forecasts[name] - forecasts["actual_count"]).abs().sum()
            for name in ("forecast", "baseline")
        }
        assert errors["forecast"] <= 0.8 * errors["baseline"]

    def test_counts_are_exact_with_no_leakage_from_forecast_week(
        self, spark, awkward, tmp_path
    ):
        def filter_before_forecast(facts):
            return [
                row
                for row in facts
                if row["trans_date"] and row["trans_date"].date() < FORECAST_START
            ]

        result_df = city_volume_forecast(spark, awkward)
        history_only_df = city_volume_forecast(
            spark, write_with_modified_facts(awkward, tmp_path, filter_before_forecast)
        )

        assert collect_rows(history_only_df.drop("actual_count")) == collect_rows(
            result_df.drop("actual_count")
        )
        by_city = group_rows(get_enriched_transactions(read_tables(awkward)), "city")
        assert result_df.count() == 7 * len(by_city.keys() - {None})
        for city, day, actual, baseline, forecast in result_df.collect():
            txn_dates = [row["trans_date"].date() for row in by_city[city]]
            assert actual == txn_dates.count(day)
            assert (
                baseline
                == sum(
                    txn_date.year == 2024 and txn_date < FORECAST_START
                    for txn_date in txn_dates
                )
                / 50
            )
            assert 0 <= forecast < math.inf
