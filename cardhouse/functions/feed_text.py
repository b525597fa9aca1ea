"""Parsers for text fields in feed files. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardhouse.tables import AMOUNT, DATE, TIME

# Upstream formats: ddMMyyyy in file names, yyyy-MM-dd HH:mm:ss timestamps, and amounts like -1250,5.
FILE_DATE_PATTERN = r"([0-9]{2})([0-9]{2})([0-9]{4})"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,16}([,.][0-9]{1,2})?\z"


def file_date(file_name: str = "file_name") -> Column:
    """Parse the first eight consecutive digits of a file name as a date, returning null if invalid."""
    digits = F.regexp_extract(file_name, FILE_DATE_PATTERN, 0)
    iso_date = F.regexp_replace(digits, FILE_DATE_PATTERN, "$3-$2-$1")
    return F.when(~digits.endswith("0000"), iso_date.try_cast(DATE))


def parse_time(text: str = "transaction_date") -> Column:
    return F.when(F.col(text).rlike(TIME_PATTERN), F.col(text).try_cast(TIME))


def parse_amount(text: str = "amount") -> Column:
    """Parse an amount with a decimal comma or point, casting directly to decimal to avoid float rounding."""
    return F.when(
        F.col(text).rlike(AMOUNT_PATTERN),
        F.expr(f"replace({text}, ',', '.')").try_cast(AMOUNT),
    )


def is_invalid_time(text: str = "transaction_date") -> Column:
    return F.isnotnull(text) & parse_time(text).isNull()


def is_invalid_amount(text: str = "amount") -> Column:
    return F.isnotnull(text) & parse_amount(text).isNull()
