"""Tests comparing sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardhouse import tables as T
from cardhouse.functions.times import DAY
from cardhouse.plans.analytics import sketches
from cardhouse.sources.dataset import Dataset
from tests.support.rows import read_tables, collect_rows, write_tables
from tests.support.rules_by_hand import group_rows


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def folder(request, awkward, data_dir):
    return awkward if request.param == "awkward" else str(data_dir / request.param)


@pytest.fixture(scope="module")
def facts(folder):
    tables = read_tables(folder)
    cities = {
        row["terminal_id"]: row["terminal_city"] for row in tables[T.DIM_TERMINALS]
    }
    return [
        row | {"city": cities.get(row["terminal"])}
        for row in tables[T.FACT_TRANSACTIONS]
    ]


def test_active_card_estimates_are_within_five_percent(spark, folder, facts):
    valid_rows = (
        row | {"day": row["trans_date"].date()}
        for row in facts
        if row["trans_date"] and row["card_num"]
    )
    groups = dict(group_rows(valid_rows, "city", "day"))
    result = sketches.approx_active_cards(spark, folder).collect()

    assert len(result) == len(groups)
    for city, day, trans_count, cards_day, cards_7d in result:
        daily_cards = [
            {row["card_num"] for row in groups.get((city, day - DAY * lag), [])}
            for lag in range(7)
        ]
        assert trans_count == len(groups[city, day])
        assert cards_day == pytest.approx(len(daily_cards[0]), rel=0.05, abs=2)
        assert cards_7d == pytest.approx(
            len(set().union(*daily_cards)), rel=0.05, abs=2
        )


def test_incremental_card_sketches_match_full_recompute(spark, awkward, warehouse):
    tables = Dataset(spark, awkward)
    for predicate in ("trans_id < '0700'", "trans_id >= '0700'"):
        with warehouse.draft() as draft:
            sketches.add_to_card_sketches(
                draft, tables.read(T.FACT_TRANSACTIONS).where(predicate), tables
            )

    incremental_df = sketches.estimate_active_cards(
        warehouse.read(sketches.CARD_SKETCHES)
    )
    assert collect_rows(incremental_df) == collect_rows(
        sketches.approx_active_cards(spark, awkward)
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder, facts):
    successful_rows = (
        row
        for row in facts
        if row["oper_result"] == "SUCCESS" and row["amt"] is not None
    )
    groups = group_rows(successful_rows, "city", "oper_type")
    result = sketches.approx_amount_quantiles(spark, folder).collect()

    assert len(result) == len(groups)
    for city, oper_type, count, min_amt, max_amt, *quantiles in result:
        amounts = sorted(row["amt"] for row in groups[city, oper_type])
        assert (count, min_amt, max_amt, quantiles) == (
            len(amounts),
            amounts[0],
            amounts[-1],
            sorted(quantiles),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(
    spark, folder, facts
):
    result = sketches.approx_heavy_hitters(spark, folder).collect()

    for entity, column in (("card", "card_num"), ("terminal", "terminal")):
        counts = Counter(row[column] for row in facts if row[column] is not None)
        heavy_hitters, total = [
            row for row in result if row.entity == entity
        ], counts.total()
        assert {row.business_key for row in heavy_hitters} >= {
            key for key in counts if counts[key] >= 0.002 * total
        }
        for _, key, estimate, total_rows in heavy_hitters:
            assert total_rows == total
            assert counts[key] >= 0.001 * total
            assert estimate == pytest.approx(counts[key], abs=0.001 * total)


def test_loaded_id_filter_is_compact_with_no_false_negatives(
    spark, folder, facts, warehouse
):
    loaded_ids = {row["trans_id"] for row in facts}
    line_counts = Counter(
        pq.read_table(f"{folder}/txn_feed.parquet")["transaction_id"]
        .drop_null()
        .to_pylist()
    )
    result = sketches.approx_loaded_id_screen(spark, folder, warehouse.root).collect()

    assert {row.trans_id: row.line_count for row in result} == line_counts
    flagged_ids = {row.trans_id for row in result if row.maybe_loaded}
    assert flagged_ids >= loaded_ids & line_counts.keys() != set()
    assert (
        len(flagged_ids - loaded_ids) <= 0.01 * len(line_counts.keys() - loaded_ids) + 5
    )
    assert (
        sum(path.stat().st_size for path in Path(warehouse.root).rglob("*.parquet"))
        <= 2 * len(loaded_ids) + 65_536
    )


def test_heavy_hitters_accept_small_share_and_reject_out_of_range_share(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        {T.FACT_TRANSACTIONS: [(str(n), None, str(n % 15_000)) for n in range(30_000)]},
    )
    assert sketches.approx_heavy_hitters(spark, folder, share=0.00005).count() == 15_000
    with pytest.raises(ValueError, match="share must lie between"):
        sketches.approx_heavy_hitters(spark, folder, share=1e-9)
