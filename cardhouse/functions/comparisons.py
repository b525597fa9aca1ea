"""Exact, null-safe comparisons: null equals null and differs from every other value."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Null-safe inequality. Never returns null, and compares structs field by field."""
    return ~F.equal_null(left, right)


def all_null(columns: Iterable[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NULL" for name in columns))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree so that hundreds of them do not overflow the planner's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def is_any_of(column: str, values: Sequence[object]) -> Column:
    """Apply `isin` in chunks of ten values, since longer lists are pushed down to Parquet only as a min/max range."""
    return any_of(
        [
            F.col(column).isin(values[start : start + 10])
            for start in range(0, len(values), 10)
        ]
    )
