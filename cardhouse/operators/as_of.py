"""As-of joins between events and the validity period in effect for their key on the event date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.times import calendar_day, month_start
from cardhouse.operators.skew import SALT_COLUMN, salt_hot_keys
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import BROADCAST, with_join_hint, choose_join_strategy

# The maximum number of periods a key can have in one month.
MAX_PARTNERS = 31


def join_as_of(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Left join each event to the period of its key that covers the date of `time_col`.

    A key's periods run from `effective_from` to `effective_to` inclusive and must not overlap; a null
    bound is open-ended. Each event is compared with at most `MAX_PARTNERS` periods: if any key has
    more, the periods are exploded over the months that have events, and month is added to the join key.
    See `join_dimension` for `spread_by`.
    """
    periods = materialize(periods)
    strategy = choose_join_strategy(periods)
    conditions = [
        F.isnotnull(time_col),
        _period_covers_day(F.col(time_col).cast("date"), F.col("effective_from")),
    ]
    if (
        not periods.groupBy(*keys)
        .count()
        .where(F.col("count") > MAX_PARTNERS)
        .isEmpty()
    ):
        months = [
            month
            for (month,) in events.select(month_start(time_col)).distinct().collect()
            if month
        ]
        strategy = choose_join_strategy(periods, copies=len(months))
        month_array = F.array(*map(calendar_day, months)).cast("array<date>")
        covered_months = F.filter(
            month_array,
            lambda month: _period_covers_day(month, month_start("effective_from")),
        )
        periods = periods.withColumn("_month", F.explode(covered_months))
        conditions.append(month_start(time_col) == F.col("_month"))
    if spread_by and strategy != BROADCAST:
        events, periods, keys = salt_hot_keys(events, periods, keys, spread_by)
    key_aliases = {key: f"_period_{key}" for key in keys}
    conditions += [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = events.join(
        with_join_hint(periods.withColumnsRenamed(key_aliases), strategy),
        conditions,
        "left",
    )
    return joined.drop(
        *key_aliases.values(), SALT_COLUMN, "_month", "effective_from", "effective_to"
    )


def _period_covers_day(day: Column, start: Column) -> Column:
    return (start.isNull() | (day >= start)) & (
        F.isnull("effective_to") | (day <= F.col("effective_to"))
    )
