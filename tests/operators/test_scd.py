"""Test that applying SCD changes for several batch dates in one pass matches row-by-row upserts."""

import random
from datetime import date, datetime

import pytest

from cardhouse.operators.scd import (
    OPEN_END_DATE,
    overwrite_changed,
    apply_scd2_changes,
    version_changes,
)
from cardhouse.plans.loading.dimensions import ACCOUNTS
from tests.support.nightly_by_hand import upsert_scd2_row, upsert_scd1_row
from tests.support.rows import assert_rows, frame

KEYS = [str(i) for i in range(400)]
DAYS = [date(2024, 3, day) for day in (1, 2, 5, 6)]


@pytest.fixture
def draw():
    return random.Random(3)


def account(draw, key):
    """Generate a random account row. Each attribute is either null or a fixed value, so every transition occurs often."""
    values = [draw.choice([None, date(2030, 1, 1)]), draw.choice([None, "client"])]
    timestamps = [
        draw.choice([None, datetime(2024, 1, draw.randint(1, 9))]) for _ in range(2)
    ]
    return dict(zip(ACCOUNTS.table.columns, [key, *values, *timestamps]))


@pytest.fixture
def deliveries(draw):
    return [
        account(draw, key) | {"batch_date": day}
        for day in DAYS
        for key in KEYS
        if draw.random() < 0.6
    ]


def test_scd1_matches_row_by_row_upserts(spark, draw, deliveries):
    accounts_by_key = {key: account(draw, key) for key in KEYS[:300]}
    input_dfs = frame(spark, ACCOUNTS.table, accounts_by_key.values()), frame(
        spark, ACCOUNTS.staging, deliveries
    )
    result_df = overwrite_changed(*input_dfs, ACCOUNTS.key, ACCOUNTS.tracked)

    for row in deliveries:
        upsert_scd1_row(accounts_by_key, row, ACCOUNTS, row["batch_date"])
    assert_rows(result_df, accounts_by_key.values())


@pytest.mark.usefixtures("either_size")
def test_scd2_handles_keys_with_zero_one_or_multiple_current_versions(
    spark, draw, deliveries
):
    version_states = [
        {"effective_to": end, "is_current": flag}
        for end in (OPEN_END_DATE, date(2020, 1, 1))
        for flag in (True, False)
    ]
    history = [
        account(draw, key) | draw.choice(version_states)
        for key in draw.choices(KEYS, k=600)
    ]
    history_df = frame(spark, ACCOUNTS.history, history)
    current_df = history_df.where("is_current")
    closed_df = history_df.where("NOT is_current")
    staged_df = frame(spark, ACCOUNTS.staging, deliveries)
    changes_df = version_changes(
        current_df, closed_df, staged_df, ACCOUNTS.key, ACCOUNTS.tracked
    )

    for row in deliveries:
        upsert_scd2_row(history, row, ACCOUNTS, row["batch_date"])
    assert_rows(
        closed_df.unionByName(apply_scd2_changes(current_df, changes_df, ACCOUNTS.key)),
        history,
    )
