"""Generate and verify candidate pairs from prefix tokens.

Candidates are pruned with the length, positional, bitmap and suffix filters before computing the exact overlap.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.common.hot_groups import salted_join
from cardhouse.llm.common.tasks import make_text_udf
from cardhouse.llm.jaccard_join.shingle_sets import Similarity

SUFFIX_FILTER_DEPTH = 2
TOKEN_BYTES = 8


def build_prefix_postings(shingle_sets: DataFrame, label: str) -> DataFrame:
    """Build an inverted index with one (`token`, `entry`) row per prefix token of each set.

    `entry` holds the token's `position` in the set, the set metadata needed by the filters, and a `label`.
    """
    unshared_count = (
        (F.col("size") - F.length("tokens") / TOKEN_BYTES)
        .cast("long")
        .alias("unshared")
    )
    set_metadata = F.struct(
        "set_id", "size", unshared_count, "parity", F.col(label).alias("label")
    ).alias("owner")
    prefix_tokens = shingle_sets.select(set_metadata, "prefix").select(
        "owner", F.posexplode("prefix").alias("index", "token")
    )
    return prefix_tokens.selectExpr(
        "token", "struct(owner.unshared + index AS position, owner.*) AS entry"
    )


def passes_positional_filter(
    entry: Column, other_size: Column, similarity: Similarity
) -> Column:
    """Return whether enough tokens remain to reach the threshold, assuming this is the sets' first shared token."""
    return similarity.is_reached(
        entry["size"] - entry["position"], entry["size"], other_size
    )


def find_candidate_pairs(token_matches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the earliest token match (`entry`, `other`) that passes the filters for each pair of sets."""
    entry, other = F.col("entry"), F.col("other")
    sizes = entry["size"], other["size"]
    length_filter = 100 * F.least(*sizes) >= similarity.percent * F.greatest(*sizes)
    positional_filter = passes_positional_filter(
        entry, other["size"], similarity
    ) & passes_positional_filter(other, entry["size"], similarity)
    # Each differing parity bit implies at least one more token in the symmetric difference (Sandes et al., 2020).
    min_hamming_distance = F.expr(
        "entry.unshared + other.unshared + bit_count(entry.parity ^ other.parity)"
    )
    bitmap_filter = similarity.is_reached(
        (sum(sizes) - min_hamming_distance) / 2, *sizes
    )
    ordered_pairs = token_matches.where(
        length_filter & positional_filter & bitmap_filter
    ).selectExpr(
        "IF(entry.set_id < other.set_id, entry, other) AS low",
        "IF(entry.set_id < other.set_id, other, entry) AS high",
    )
    by_pair = ordered_pairs.groupBy(
        F.col("low.set_id").alias("low_id"), F.col("high.set_id").alias("high_id")
    )
    return by_pair.agg(F.min("low").alias("low"), F.min("high").alias("high"))


def verify_candidate_pairs(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `low` and `high` entries and the `jaccard` index of each pair that meets the similarity threshold.

    `candidates` should be the materialized output of `find_candidate_pairs`.
    """
    joined = candidates
    for side, other_side in (("low", "high"), ("high", "low")):
        join_key = f"{side}_id"
        tokens = shingle_sets.select("set_id", "tokens").toDF(
            join_key, f"{side}_tokens"
        )
        joined = salted_join(
            joined,
            tokens,
            join_key,
            F.col(f"{other_side}_id"),
            candidates.groupBy(join_key).count(),
        )
    jaccard_udf = make_text_udf(
        candidates.sparkSession,
        "array<double>",
        partial(map, partial(_jaccard_if_linked, similarity)),
    )
    jaccard = jaccard_udf(
        "low_tokens",
        "high_tokens",
        "low.size",
        "high.size",
        "low.position",
        "high.position",
    )
    return joined.select("low", "high", F.explode(jaccard).alias("jaccard"))


def hamming_bound(first: np.ndarray, second: np.ndarray, depth: int) -> int:
    """Return the suffix filter's lower bound on the Hamming distance by recursively partitioning two sorted arrays."""
    if not (depth and len(first) and len(second)):
        return abs(len(first) - len(second))
    middle = len(second) // 2
    split = int(first.searchsorted(second[middle]))
    pivot_found = int(split < len(first) and first[split] == second[middle])
    left_bound = hamming_bound(first[:split], second[:middle], depth - 1)
    return (
        left_bound
        + 1
        - pivot_found
        + hamming_bound(first[split + pivot_found :], second[middle + 1 :], depth - 1)
    )


def _jaccard_if_linked(
    similarity: Similarity,
    low: bytes,
    high: bytes,
    low_size: int,
    high_size: int,
    low_met_at: int,
    high_met_at: int,
) -> list[float]:
    low_tokens = np.frombuffer(low, np.int64)
    high_tokens = np.frombuffer(high, np.int64)
    low_suffix = low_tokens[low_met_at - low_size :]
    high_suffix = high_tokens[high_met_at - high_size :]
    min_hamming_distance = hamming_bound(low_suffix, high_suffix, SUFFIX_FILTER_DEPTH)
    max_prefix_overlap = min(
        len(low_tokens) - len(low_suffix), len(high_tokens) - len(high_suffix)
    )
    max_suffix_overlap = (
        len(low_suffix) + len(high_suffix) - min_hamming_distance
    ) // 2
    if not similarity.is_reached(
        max_prefix_overlap + max_suffix_overlap, low_size, high_size
    ):
        return []
    overlap = len(np.intersect1d(low_tokens, high_tokens, assume_unique=True))
    return (
        [overlap / (low_size + high_size - overlap)]
        if similarity.is_reached(overlap, low_size, high_size)
        else []
    )
