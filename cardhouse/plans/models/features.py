"""Per-transaction features shared by several models. All features are non-null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardhouse.functions.operations import WITHDRAW

NIGHT_END_HOUR = 6
# Integer sums do not depend on row order, so fixed-point features are deterministic across runs.
FIXED_POINT_SCALE = 10_000


def indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def is_night() -> Column:
    return F.hour("trans_date") < NIGHT_END_HOUR


def is_withdrawal() -> Column:
    return F.col("oper_type") == WITHDRAW


def log_amount() -> Column:
    return F.expr("ln(1 + abs(double(coalesce(amt, 0))))")


def to_fixed_point(value: Column) -> Column:
    return F.floor(value * FIXED_POINT_SCALE)
