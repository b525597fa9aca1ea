"""Tests for parsing file names, timestamps and amounts. The malformed strings are intentional."""

from datetime import date, datetime
from decimal import Decimal

from cardhouse.functions.feed_text import file_date, parse_amount, parse_time
from cardhouse.sources.drop_folder import DroppedFile
from cardhouse.tables import TEXT, Table
from tests.support.awkward_bank import INVALID_AMOUNTS, INVALID_TIMESTAMPS
from tests.support.rows import frame


def parse_texts(spark, parser, texts):
    df = frame(spark, Table("texts", {"text": TEXT}), [(text,) for text in texts])
    return dict(df.select("text", parser("text")).collect())


def test_spark_and_python_parse_same_file_date(spark):
    expected = {
        "transactions_29022024_c01.txt": date(2024, 2, 29),
        "c01_0103202499_02032024.txt": date(2024, 3, 1),
        "1234567_01030999": date(999, 3, 1),
        "transactions_29022023_01032024.txt": None,
        "transactions_20240301.txt": None,
        "transactions_01010000.txt": None,
        "transactions_٠١٠٣٢٠٢٤.txt": None,
        "2024-03-01": None,
    }
    assert parse_texts(spark, file_date, expected) == expected
    assert {
        name: DroppedFile("drop", name, 0).file_date for name in expected
    } == expected


def test_parses_only_valid_timestamps_in_exact_format(spark):
    # The first value falls in the session time zone's DST gap, the second in the Julian-Gregorian cutover gap.
    valid_timestamps = [
        "2024-10-06 02:15:00",
        "1582-10-10 00:00:00",
        "2024-02-29 23:59:59",
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid_timestamps}
    expected |= dict.fromkeys(
        [*INVALID_TIMESTAMPS, "2024-02-27 10:00:00\n", "0000-01-01 00:00:00", "", None]
    )
    assert parse_texts(spark, parse_time, expected) == expected


def test_parses_amounts_without_precision_loss(spark):
    valid_amounts = {
        "12,5": "12.50",
        "1000": "1000",
        "-40.00": "-40",
        "9999999999999999,99": "9999999999999999.99",
    }
    expected = {text: Decimal(amount) for text, amount in valid_amounts.items()}
    expected |= dict.fromkeys([*INVALID_AMOUNTS, "5\n", "", None])
    assert parse_texts(spark, parse_amount, expected) == expected
