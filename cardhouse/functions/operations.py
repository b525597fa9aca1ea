"""Predicates and aggregations for card transactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardhouse.tables import TOTAL

# Operation results and debit operation types, as they appear in the source feeds.
SUCCESS, REJECT = "SUCCESS", "REJECT"
WITHDRAW, PAYMENT = "WITHDRAW", "PAYMENT"


def is_success() -> Column:
    return F.col("oper_result") == SUCCESS


def is_reject() -> Column:
    return F.col("oper_result") == REJECT


def is_debit() -> Column:
    return F.col("oper_type").isin(WITHDRAW, PAYMENT)


def amount_if(condition: Column) -> Column:
    return F.when(condition, F.col("amt"))


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def review_counts() -> list[Column]:
    """Return counts of the transactions that manual review confirmed as fraud and those it cleared."""
    return [
        F.expr("count_if(fraud_label) AS confirmed"),
        F.expr("count_if(NOT fraud_label) AS cleared"),
    ]
