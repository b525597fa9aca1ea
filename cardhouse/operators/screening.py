"""Primary and foreign key validation for staged rows, since Parquet does not enforce constraints.

Validated rows have a `reason` column: null if the row is valid, otherwise the first check it failed.
For large inputs, the violating keys are computed first. They are usually few enough to broadcast,
which avoids reshuffling the full rows for each check.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.comparisons import first_matching_label
from cardhouse.operators.joins import join_dimension, join_summary, union_all
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import UNPACKED, is_broadcastable


def fold_copies(staged: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Deduplicate rows on `fields` within each batch date, storing the occurrence count in `copies`."""
    file_name_aggs = (
        [F.min("file_name").alias("file_name")] if "file_name" in staged.columns else []
    )
    return staged.groupBy(*fields, "batch_date").agg(
        F.count("*").alias("copies"), *file_name_aggs
    )


def screen_keys(staged: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Deduplicate, then reject null keys and all conflicting rows that share a key and batch date.

    For large inputs, only the key hashes are shuffled, followed by the rows with a duplicate hash.
    """
    if is_broadcastable(staged, UNPACKED):
        deduped = _deduplicate_staged(staged, key, fields)
    else:
        hashed = staged.withColumn("_hash", F.xxhash64(key, "batch_date"))
        duplicate_hashes = materialize(
            hashed.groupBy("_hash").count().where("count > 1").select("_hash")
        )
        unique, duplicates = (
            join_dimension(hashed, duplicate_hashes, "_hash", how)
            for how in ("anti", "semi")
        )
        deduped = _deduplicate_staged(materialize(duplicates), key, fields)
        one = F.lit(1).cast("long")
        deduped = deduped.union(
            unique.withColumns({"copies": one, "_lines": one}).select(deduped.columns)
        )
    reason = first_matching_label(
        {"null_id": F.isnull(key), "conflict": F.col("_lines") > 1}
    )
    return deduped.withColumn("reason", reason).drop("_lines")


def _deduplicate_staged(
    staged: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Deduplicate rows. If a key has multiple distinct rows in a batch date, `_lines` holds their count."""
    group_cols = [key, "batch_date"]
    # A window sends all rows for a key to one task, which is only safe if the whole input fits in one task.
    if is_broadcastable(staged):
        deduped = fold_copies(staged.repartition(key), fields)
        return deduped.withColumn(
            "_lines", F.count("*").over(Window.partitionBy(group_cols))
        )
    deduped = materialize(fold_copies(staged, fields))
    conflicts = (
        deduped.groupBy(group_cols)
        .agg(F.count("*").alias("_lines"))
        .where("_lines > 1")
    )
    return join_dimension(deduped, materialize(conflicts), group_cols)


def refuse(validated: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Reject still-valid rows that match a check, setting `reason` to the name of the first match."""
    return validated.withColumn(
        "reason", F.coalesce("reason", first_matching_label(checks))
    )


def known_keys(*parents: DataFrame) -> DataFrame:
    """Return the distinct keys in the parents' first columns, each with its earliest `known_from` date.

    Keys from a parent with a `batch_date` column are valid from that date on. Other keys are always valid.
    """

    def select_keys(parent: DataFrame) -> DataFrame:
        valid_from = (
            "batch_date" if "batch_date" in parent.columns else "DATE '0001-01-01'"
        )
        return parent.selectExpr(
            f"{parent.columns[0]} AS known_key", f"{valid_from} AS known_from"
        )

    return (
        union_all(map(select_keys, parents))
        .groupBy("known_key")
        .agg(F.min("known_from").alias("known_from"))
    )


def flag_unknown_keys(
    rows: DataFrame, column: str, known: DataFrame, flag: str
) -> DataFrame:
    """Add `flag`, true where `column` is non-null but missing from `known_keys` as of the row's batch date."""
    return unknown_flagger(rows, column, known, flag)(rows)


def unknown_flagger(
    rows: DataFrame, column: str, known: DataFrame, flag: str
) -> Callable[[DataFrame], DataFrame]:
    """Find unmatched foreign keys in `rows` and return a transform that adds `flag` after other checks have run."""
    known = known.withColumnRenamed("known_key", column)
    is_unknown = F.expr(
        f"{column} IS NOT NULL AND (known_from IS NULL OR known_from > batch_date)"
    )
    if is_broadcastable(known) or is_broadcastable(rows):
        return (
            lambda df: join_summary(df, known, column)
            .withColumn(flag, is_unknown)
            .drop("known_from")
        )
    keys = [column, "batch_date"]
    unknown = materialize(
        rows.select(keys)
        .distinct()
        .join(known, column, "left")
        .where(is_unknown)
        .select(keys)
    )
    return lambda df: join_dimension(
        df, unknown.withColumn(flag, F.lit(True)), keys
    ).fillna({flag: False})


def reject_unknown_keys(
    validated: DataFrame, column: str, known: DataFrame, reason: str
) -> DataFrame:
    flagged = flag_unknown_keys(validated, column, known, "_unknown")
    return refuse(flagged, {reason: F.col("_unknown")}).drop("_unknown")


def get_valid_records(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NULL").drop("reason", "copies", "file_name")


def refused(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NOT NULL")


def deduplicate_with_conflict_flag(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per non-null key. If its rows conflict on `fields`, keep any one and set `is_disputed`."""
    values = F.struct(*fields)
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.min(values).alias("_values"),
            (F.min(values) != F.max(values)).alias("is_disputed"),
        )
        .select(*keys, "_values.*", "is_disputed")
    )
