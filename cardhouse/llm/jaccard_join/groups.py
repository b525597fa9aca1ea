"""Find similar document pairs, group them into connected components, and drop near duplicates.

Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer words than the shingle size
produces a single shingle. A null text or one with no words has an empty shingle set and matches
nothing. Shingles are compared by their 64-bit hashes.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import keep_representatives, row_key
from cardhouse.llm.common.hot_groups import salted_join
from cardhouse.llm.common.steps import stored_step
from cardhouse.llm.jaccard_join.pairs import (
    passes_positional_filter,
    find_candidate_pairs,
    build_prefix_postings,
    verify_candidate_pairs,
)
from cardhouse.llm.jaccard_join.shingle_sets import Similarity, ordered_sets
from cardhouse.operators.graph import connected_components
from cardhouse.runtime.scratch import materialize

PROBE_GROWTH = 1024


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    Pairs have `first_id`, `second_id` and `jaccard`, with each set identified by its smallest `doc_id`. The
    mapping has `doc_id` and `representative_id` for every input row. The number of pairs is quadratic in
    the size of a near-duplicate group; `near_duplicate_groups` avoids generating them all.
    """
    rows = ordered_sets(docs, similarity)
    shingle_sets = _distinct_sets(rows)
    postings = materialize(build_prefix_postings(shingle_sets, "leader"))
    token_matches = salted_join(
        postings, postings.toDF("token", "other"), "token", spread=F.col("entry")
    )
    candidates = materialize(
        find_candidate_pairs(
            token_matches.where("entry.set_id < other.set_id"), similarity
        )
    )
    verified_pairs = verify_candidate_pairs(
        candidates, shingle_sets, similarity
    ).selectExpr(
        "least(low.label, high.label).row.doc_id AS first_id",
        "greatest(low.label, high.label).row.doc_id AS second_id",
        "jaccard",
    )
    members = _with_representatives(rows, shingle_sets).selectExpr(
        "row.doc_id", "leader.row.doc_id AS representative_id"
    )
    return verified_pairs, members


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    probe_growth: int = PROBE_GROWTH,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each row.

    Repeated rows are all returned. `component_id` is null only if every id in the group is null. Other
    columns are ignored, texts are never truncated, and empty input produces an empty result.
    `probe_growth` trades off iterations against candidate pairs and does not affect the result.
    """
    grouped = _group_near_duplicates(docs, similarity, probe_growth)
    return grouped.selectExpr(
        "row.doc_id", "size AS n_shingles", "leader.row.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all its columns.

    Ties between different texts are broken by smallest hash, and repeated rows are deduplicated. Rows with
    no words belong to no group and are all kept.
    """
    grouped = _group_near_duplicates(docs, similarity, PROBE_GROWTH).where(
        "set_id IS NOT NULL"
    )
    return keep_representatives(
        docs, grouped.selectExpr("row", "row = leader.row AS leads"), row_key()
    )


def _group_near_duplicates(
    docs: DataFrame, similarity: Similarity, probe_growth: int
) -> DataFrame:
    rows = ordered_sets(docs, similarity)
    return _with_representatives(
        rows, _find_group_representatives(rows, similarity, probe_growth)
    )


def _representative_sort_key() -> Column:
    return F.struct(F.isnull("row.doc_id").alias("nameless"), "row")


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return one row per non-null `set_id`, with its row count (`copies`) and representative row (`leader`)."""
    set_columns = (
        F.first(name).alias(name) for name in ("size", "tokens", "prefix", "parity")
    )
    by_set = rows.where("set_id IS NOT NULL").groupBy("set_id")
    return materialize(
        by_set.agg(
            *set_columns,
            F.count("*").alias("copies"),
            F.min(_representative_sort_key()).alias("leader"),
        )
    )


def _with_representatives(rows: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    rows = rows.select("row", "size", "set_id")
    matched_rows = salted_join(
        rows,
        shingle_sets.select("set_id", "copies", "leader"),
        "set_id",
        F.col("row"),
        "copies",
    )
    return matched_rows.drop("copies").unionByName(
        rows.where("set_id IS NULL").withColumn("leader", _representative_sort_key())
    )


@stored_step
def _find_group_representatives(
    rows: DataFrame, similarity: Similarity, probe_growth: int
) -> DataFrame:
    """Return each distinct set with the representative (`leader`) of its connected component."""
    labels = _label_components(_distinct_sets(rows), similarity, probe_growth)
    representatives = materialize(
        labels.groupBy("component").agg(
            F.min("leader").alias("leader"), F.count("*").alias("sets")
        )
    )
    return salted_join(
        labels.drop("leader"), representatives, "component", F.col("set_id"), "sets"
    )


def _label_components(
    shingle_sets: DataFrame, similarity: Similarity, probe_growth: int
) -> DataFrame:
    """Label each set with its connected component, skipping pairs already known to be connected.

    Each iteration selects some of a token's postings as probes, joins them to its postings from other
    components, then removes them from the posting list. The first iteration uses only the posting with the
    lowest position, which connects most of a near-duplicate group with one pair per set. Later iterations
    sample a growing number of postings outside the token's largest component, until none remain.
    No pair is verified twice.
    """
    labels = shingle_sets.select(
        "set_id", "copies", "leader", F.col("set_id").alias("component")
    )
    postings = build_prefix_postings(shingle_sets, label="set_id")
    checked_pairs = []
    for probe_budget in (
        probe_growth**iteration - 1 for iteration in itertools.count()
    ):
        token_stats = materialize(_cross_component_tokens(postings))
        max_outside_main = token_stats.agg(F.max("outsiders")).first()[0]
        if not max_outside_main:
            return labels
        postings = materialize(
            _with_probes(postings, token_stats, probe_budget, similarity)
        )
        probes = postings.where("is_probe").selectExpr("token", "entry AS other")
        token_matches = salted_join(
            postings,
            probes,
            "token",
            F.col("entry"),
            token_stats.select("token", "members"),
        )
        candidates = find_candidate_pairs(
            token_matches.where("entry.label != other.label"), similarity
        )
        for previous_pairs in checked_pairs:
            candidates = candidates.join(previous_pairs, ["low_id", "high_id"], "anti")
        checked_pairs.append(materialize(candidates))
        labels = _merged(
            labels, verify_candidate_pairs(checked_pairs[-1], shingle_sets, similarity)
        )
        if max_outside_main <= probe_budget:
            return labels
        remaining = (
            postings.where("NOT is_probe")
            .select("token", "entry", "entry.set_id")
            .join(labels, "set_id")
        )
        postings = materialize(
            remaining.select(
                "token",
                F.col("entry").withField("label", labels.component).alias("entry"),
            )
        )


def _cross_component_tokens(postings: DataFrame) -> DataFrame:
    """Return statistics for tokens whose postings span multiple components.

    `main` is the component with the most postings, and `outsiders` counts the postings in all the others.
    """
    component_stats = postings.groupBy(
        "token", F.col("entry.label").alias("component")
    ).agg(
        F.count("*").alias("members"),
        F.min("entry").alias("centre"),
        F.min("entry.size").alias("smallest"),
    )
    token_stats = component_stats.groupBy("token").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(F.struct("members", "component"))["component"].alias("main"),
        F.min("centre").alias("centre"),
        F.min("smallest").alias("smallest"),
    )
    return token_stats.where("outsiders > 0")


def _with_probes(
    postings: DataFrame,
    token_stats: DataFrame,
    probe_budget: int,
    similarity: Similarity,
) -> DataFrame:
    """Drop postings that cannot pass the positional filter against any set, and add an `is_probe` flag.

    A token's probes are its `centre` posting and about `probe_budget` postings outside its `main` component.
    """
    joined = salted_join(postings, token_stats, "token", F.col("entry"), "members")
    is_sampled = f"entry.label != main AND pmod(xxhash64(token, entry), outsiders) < {probe_budget}"
    is_probe = F.expr(f"entry = centre OR {is_sampled}").alias("is_probe")
    return joined.where(
        passes_positional_filter(F.col("entry"), F.col("smallest"), similarity)
    ).select(*postings.columns, is_probe)


def _merged(labels: DataFrame, verified_pairs: DataFrame) -> DataFrame:
    endpoints = "low.label", "high.label"
    edges = materialize(
        verified_pairs.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("anchor")
        )
    )
    if edges.isEmpty():
        return labels
    component_mapping = connected_components(edges).toDF("component", "merged")
    relabelled = salted_join(
        labels, component_mapping, "component", spread=F.col("set_id"), how="left"
    )
    return materialize(
        relabelled.withColumn("component", F.coalesce("merged", "component")).drop(
            "merged"
        )
    )
