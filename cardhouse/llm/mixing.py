"""Mix sources to target weights using hash-based sampling, without sorting or shuffling documents.

Each document gets a deterministic 60-bit sampling hash (`draw`). A source is repeated for as many full
epochs as its target allows, plus a partial epoch of the documents that hash below its threshold. The
threshold comes from a histogram of word counts by source and hash bucket, refining only the bucket
that crosses the budget. Because the hashes are deterministic, mixes are nested: a larger budget yields
a superset of a smaller one, and one histogram can be reused for any number of budgets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import (
    WHITESPACE_CHARS,
    has_words,
    text_or_empty,
    unused_column_name,
    with_struct_fields,
)
from cardhouse.llm.common.hot_groups import salted_join
from cardhouse.runtime.scratch import materialize

DRAW_BITS = 60
BITS_PER_LEVEL = 12


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` is either a mapping by source name, where unlisted sources get zero weight, or a
    sequence assigned cyclically to the sources in code point order, nulls last.
    The total target is `budget` times the corpus word count. Each source is capped at `max_epochs`
    times its own word count, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and no negative weight, budget or number of epochs"
            )

    def draw(self) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", text_or_empty()), 64 - DRAW_BITS
        )


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "long"
    )


def plan_mix(
    docs: DataFrame, config: MixConfig, smaller_budgets: Sequence[float] = ()
) -> DataFrame:
    """Return one row per source `key` with its `documents`, `source_size` and `shares`.

    `shares` has one allocation per `budget`, ascending up to `config.budget`. Each holds the source's
    `target` word count, its number of full `epochs`, and the hash `threshold` for the partial epoch.
    """
    if not all(0 <= budget <= config.budget for budget in smaller_budgets):
        raise ValueError(
            f"nested budgets must lie between 0 and the recipe's {config.budget}"
        )
    budgets = sorted({float(budget) for budget in (*smaller_budgets, config.budget)})
    doc_hashes = materialize(
        docs.select(
            _source_key(), config.draw().alias("draw"), word_count().alias("size")
        )
    )
    targets = materialize(_targets(doc_hashes, config, budgets))
    plan = targets.join(
        _sampling_thresholds(doc_hashes.where("size > 0"), targets),
        ["key", "budget"],
        "left",
    )
    shares = F.sort_array(
        F.collect_list(F.struct("budget", "target", "epochs", "threshold"))
    )
    return materialize(
        plan.groupBy("key", "documents", "source_size").agg(shares.alias("shares"))
    )


def with_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's number of `copies` in the mix, and its `source_size` and `target` in words.

    A source deviates from its target by at most half the size of the document at its threshold. Null
    is treated as a separate source. Documents without words, such as null texts, get zero copies. Rows
    with the same ID, text and source share a hash and are sampled identically. See the package docs
    for handling of empty tables, long texts and other columns.
    """
    shares_col = unused_column_name(docs)
    return with_struct_fields(
        _with_shares(docs, shares_col, config),
        F.col(shares_col)[0].dropFields("budget"),
    ).drop(shares_col)


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix, with one row per document copy (see `with_copies`), numbered by a 1-based `epoch`."""
    shares_col = unused_column_name(docs)
    return _explode_epochs(_with_shares(docs, shares_col, config), shares_col).drop(
        shares_col
    )


def nested_mixes(
    docs: DataFrame, config: MixConfig, smaller_budgets: Sequence[float]
) -> DataFrame:
    """Return the rows of `mix_sources`, each tagged with the smallest `budget` whose mix includes it.

    Budgets come from `smaller_budgets` and `config.budget`. The rows at or below a budget form exactly
    that budget's mix, so one table partitioned by `budget` supports training runs of every size. The
    texts are scanned twice, regardless of the number of budgets.
    """
    shares_col = unused_column_name(docs)
    sampled = _explode_epochs(
        _with_shares(docs, shares_col, config, smaller_budgets), shares_col
    )
    matching_shares = F.filter(
        shares_col, lambda share: share["copies"] >= F.col("epoch")
    )
    return sampled.withColumn("budget", matching_shares[0]["budget"]).drop(shares_col)


def _with_shares(
    docs: DataFrame,
    shares_col: str,
    config: MixConfig,
    smaller_budgets: Sequence[float] = (),
) -> DataFrame:
    def build_document_share(share: Column) -> Column:
        num_epochs = share["epochs"] + (F.col("draw") < share["threshold"]).cast("long")
        copies = (
            F.when(has_words(F.col("document.text")), num_epochs)
            .otherwise(0)
            .alias("copies")
        )
        return F.struct(
            share["budget"].alias("budget"),
            "source_size",
            share["target"].alias("target"),
            copies,
        )

    keyed_docs = docs.select(
        F.struct("*").alias("document"), _source_key(), config.draw().alias("draw")
    )
    plan = plan_mix(docs, config, smaller_budgets)
    joined = salted_join(
        keyed_docs, plan, "key", spread=F.col("draw"), size="documents"
    )
    # Transform before flattening the struct, or names in the lambda could resolve to the document's own columns.
    docs_with_shares = joined.select(
        "document", F.transform("shares", build_document_share).alias(shares_col)
    )
    return docs_with_shares.select("document.*", shares_col)


def _explode_epochs(docs: DataFrame, shares_col: str) -> DataFrame:
    copies = F.element_at(shares_col, -1)["copies"]
    return docs.withColumn(
        "epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))
    )


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _source_weight(config: MixConfig) -> Column:
    source = F.col("key.source")
    if isinstance(config.weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in config.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))
    rank = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(
        F.lit([float(weight) for weight in config.weights]), rank % len(config.weights)
    )


def _targets(
    doc_hashes: DataFrame, config: MixConfig, budgets: list[float]
) -> DataFrame:
    """Compute source targets for each `budget` by closed-form water-filling. Windows span one row per source.

    Sources saturate in order of cap-to-weight ratio. For each source, assuming all earlier ones are
    saturated gives a candidate level (words per unit weight) for the rest. The true level is the maximum.
    """
    sources = doc_hashes.groupBy("key").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = sources.withColumns(
        {
            "weight": _source_weight(config),
            "cap": F.col("source_size") * config.max_epochs,
        }
    )
    sources = sources.withColumn("budget", F.explode(F.lit(budgets)))
    saturation_window = Window.partitionBy("budget").orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "key"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.col("budget") * F.sum("source_size").over(
        full_window
    ) - F.zeroifnull(F.sum("cap").over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    levels = sources.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    target = F.least(
        "cap", F.zeroifnull(F.max("level").over(full_window)) * F.col("weight")
    )
    targets = levels.select(
        "key", "budget", "documents", "source_size", target.alias("target")
    )
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    partial_epoch_words = F.greatest(
        F.col("target") - epochs * F.col("source_size"), F.lit(0)
    )
    return targets.withColumns({"epochs": epochs, "wanted": partial_epoch_words})


def _sampling_thresholds(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash `threshold` for each source and budget whose sampled word count is closest to `wanted`."""
    boundary, group_cols = targets, ["key"]
    for shift in range(DRAW_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        boundary = materialize(
            _boundary_buckets(
                doc_hashes,
                boundary.select("key", "budget", "wanted"),
                group_cols,
                shift,
            )
        )
        if boundary.where("low != high").isEmpty():
            break
        join_key = F.struct(*group_cols).alias("scope")
        joined = salted_join(
            doc_hashes.select(join_key, "draw", "size"),
            boundary.select(join_key, "*"),
            "scope",
            spread=F.col("draw"),
        )
        # All budgets share the first histogram; after that, each refines its own boundary bucket.
        group_cols = ["key", "budget"]
        doc_hashes = materialize(
            joined.where("draw BETWEEN low AND high").select(
                *group_cols, "draw", "size"
            )
        )
    return boundary.selectExpr(
        "key", "budget", "low + IF(2 * wanted >= words, 1, 0) AS threshold"
    )


def _boundary_buckets(
    doc_hashes: DataFrame, budgets: DataFrame, group_cols: list[str], shift: int
) -> DataFrame:
    """Return the bucket that crosses each source's budget, with the word count still needed from it as `wanted`."""
    histogram = doc_hashes.groupBy(
        *group_cols, F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("low"),
        F.max("draw").alias("high"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    ) - F.col("words")
    remaining = histogram.join(budgets, group_cols).withColumn(
        "wanted", F.col("wanted") - preceding_words
    )
    return remaining.where("wanted >= 0 AND wanted < words")
