"""Personalised PageRank on a bipartite graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.operators.joins import join_dimension, union_all
from cardhouse.runtime.scratch import IterationCheckpoint, materialize
from cardhouse.runtime.session import cached
from cardhouse.runtime.sizes import get_shuffle_partitions

STEPS_BETWEEN_WRITES = 5
ARCS_PER_SHARD = 50_000


def bipartite_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    arcs_per_shard: int = ARCS_PER_SHARD,
) -> DataFrame:
    """Return `side`, `node`, `is_seed` and `score` per node, from distinct edges (`left`, `right`, `weight`, `is_seed`).

    The personalisation vector is uniform over left nodes with a seed edge and sums to 1. In each iteration,
    every node distributes its score to its neighbours by edge weight. Its new score is `damping` times
    its incoming contributions plus `1 - damping` times its personalisation value.

    Each side depends only on the other side's previous scores. Tracking two consecutive scores per
    node therefore lets each iteration traverse the edges in one direction only, which halves the work.
    The arcs of each direction are partitioned once, after which only scores are shuffled. A high-degree
    node's arcs are split into shards of about `arcs_per_shard`, and its score is replicated to each.
    """
    edges = materialize(edges)
    seed_exprs = {"left": F.bool_or("is_seed"), "right": F.lit(False)}
    nodes = {
        side: _nodes(edges, side, is_seed, arcs_per_shard)
        for side, is_seed in seed_exprs.items()
    }
    arcs = _arcs(edges, nodes)
    seed_score = 1 / max(nodes["left"].where("is_seed").count(), 1)

    def propagate(scores: DataFrame, out_arcs: DataFrame) -> DataFrame:
        teleport = F.when(F.bool_or("is_seed"), (1 - damping) * seed_score).otherwise(
            0.0
        )
        score_exprs = (
            (teleport + damping * F.expr(f"sum({name} * share)")).alias(name)
            for name in ("latest", "previous")
        )
        replicated = scores.selectExpr(
            "id", "explode(sequence(0, shards - 1)) AS shard", "latest", "previous"
        )
        contributions = out_arcs.join(replicated, ["id", "shard"])
        return contributions.groupBy(F.col("target").alias("id"), "shards").agg(
            *score_exprs
        )

    def join_nodes(side: str, scores: DataFrame, score_col: str) -> DataFrame:
        return (
            nodes[side]
            .join(scores, "id")
            .selectExpr(f"'{side}' AS side", "node", "is_seed", f"{score_col} AS score")
        )

    scores = nodes["left"].selectExpr(
        "id", "shards", f"IF(is_seed, {seed_score!r}D, 0D) AS latest", "0D AS previous"
    )
    src_side = "left"
    dst_side = "right"
    checkpoint = IterationCheckpoint()
    with cached(_leaving(arcs, src_side, dst_side)) as out_arcs, cached(
        _leaving(arcs, dst_side, src_side)
    ) as in_arcs:
        for iteration in range(1, iterations + 1):
            scores = propagate(scores, out_arcs)
            src_side, dst_side, out_arcs, in_arcs = (
                dst_side,
                src_side,
                in_arcs,
                out_arcs,
            )
            if iteration % STEPS_BETWEEN_WRITES == 0 or iteration == iterations:
                scores = checkpoint.advance(scores)
        both_sides = [
            join_nodes(src_side, scores, "latest"),
            join_nodes(dst_side, propagate(scores, out_arcs), "previous"),
        ]
        return checkpoint.advance(union_all(both_sides))


def _nodes(
    edges: DataFrame, side: str, is_seed: Column, arcs_per_shard: int
) -> DataFrame:
    """Return one side's nodes with a numeric `id` for cheaper joins, materialized to keep the ids stable."""
    totals = edges.groupBy(F.col(side).alias("node")).agg(
        F.sum("weight").alias("total"),
        is_seed.alias("is_seed"),
        F.ceil(F.count("*") / arcs_per_shard).alias("shards"),
    )
    return materialize(totals.withColumn("id", F.monotonically_increasing_id()))


def _arcs(edges: DataFrame, nodes: dict[str, DataFrame]) -> DataFrame:
    """Replace each edge endpoint with a struct of its node attributes and normalized edge weight (`share`)."""
    arcs = edges.drop("is_seed")
    for side, side_nodes in nodes.items():
        endpoint = F.expr("struct(id, is_seed, shards, weight / total AS share)")
        arcs = join_dimension(
            arcs, side_nodes.withColumnRenamed("node", side), side, "inner"
        )
        arcs = arcs.withColumn(side, endpoint).drop("id", "total", "is_seed", "shards")
    return materialize(arcs.drop("weight"))


def _leaving(arcs: DataFrame, src_side: str, dst_side: str) -> DataFrame:
    """Return the arcs in one direction, partitioned and sorted by the join key: the source's `id` and `shard`."""
    directed = arcs.selectExpr(
        f"{src_side}.id",
        f"pmod(xxhash64({dst_side}.id), {src_side}.shards) AS shard",
        f"{src_side}.share",
        f"{dst_side}.id AS target",
        f"{dst_side}.is_seed",
        f"{dst_side}.shards",
    )
    return directed.repartition(
        get_shuffle_partitions(arcs), "id", "shard"
    ).sortWithinPartitions("id", "shard")
