"""Incremental exact deduplication over immutable snapshots that track the first occurrence of each text."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.llm.common.buckets import published, read_buckets, write_buckets
from cardhouse.llm.common.documents import (
    WHITESPACE_CHARS,
    keep_representatives,
    text_or_empty,
)
from cardhouse.llm.common.hot_groups import salted_join
from cardhouse.llm.common.tasks import distribute_package
from cardhouse.llm.exact_dedup.fuse_filter import FuseFilter
from cardhouse.operators.joins import union_all
from cardhouse.runtime.files import FileSystemClient
from cardhouse.runtime.scratch import materialize, new_temp_path
from cardhouse.runtime.sizes import (
    with_join_hint,
    choose_join_strategy,
    get_shuffle_partitions,
)

CONTENT_SCHEMA = "digest binary, content string"
FILTER_SCHEMA = (
    "shard long, snapshot long, seed long, segment_bits long, fingerprints binary"
)
FILTER_HIT_SCHEMA = "digest binary, snapshot long"


@dataclass(frozen=True)
class Snapshot:
    number: int
    buckets: int

    @property
    def name(self) -> str:
        return f"snapshot{self.number:06}-buckets{self.buckets}"


class SnapshotStore:
    """A directory of snapshots, one per batch of documents. Each snapshot contains four tables:

    - `members`: the id, length and SHA-256 digest of each row in the batch;
    - `contents`: the batch's distinct normalised texts, bucketed by digest;
    - `filters`: a static binary fuse filter for each shard of those digests;
    - `origins`: for each previously seen text, the earliest snapshot with identical content.

    The bucket and shard counts are fixed at the session's shuffle partition count when the first batch is added.
    """

    def __init__(self, spark: SparkSession, folder: str):
        distribute_package(spark)
        self.spark = spark
        self.folder = FileSystemClient(spark).absolute(folder)

    def snapshots(self) -> list[Snapshot]:
        names = (
            name
            for name in FileSystemClient(self.spark).names(self.folder)
            if name.startswith("snapshot")
        )
        return [Snapshot(*map(int, re.findall(r"\d+", name))) for name in names]

    def add(self, docs: DataFrame) -> None:
        """Store a batch as the next snapshot.

        The batch is deduplicated first, so each distinct text is checked once. Only digests that match
        a previous snapshot's filter are joined to that snapshot's buckets for a byte-for-byte comparison.
        """
        previous = self.snapshots()
        snapshot = Snapshot(
            len(previous),
            previous[0].buckets if previous else get_shuffle_partitions(docs),
        )
        rows = docs.select(
            "doc_id",
            F.length(text_or_empty()).alias("chars"),
            _normalised_content().alias("content"),
        )
        rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
        with published(self.spark, self.folder, snapshot.name) as staging_dir:
            rows.drop("content").withColumn(
                "snapshot", F.lit(snapshot.number)
            ).write.parquet(f"{staging_dir}/members")
            distinct_contents = rows.groupBy("digest").agg(
                F.first("content").alias("content")
            )
            write_buckets(
                distinct_contents, f"{staging_dir}/contents", "digest", snapshot.buckets
            )
            contents = read_buckets(
                self.spark,
                f"{staging_dir}/contents",
                CONTENT_SCHEMA,
                "digest",
                snapshot.buckets,
            )
            keys = _filter_keys(contents, snapshot.buckets)
            _build_filters(keys, snapshot.number).write.parquet(
                f"{staging_dir}/filters"
            )
            origins = (
                self._confirmed(contents, keys, previous)
                .groupBy("digest")
                .agg(F.min("snapshot").alias("origin"))
            )
            origins.withColumn("snapshot", F.lit(snapshot.number)).write.parquet(
                f"{staging_dir}/origins"
            )

    def duplicates(self) -> DataFrame:
        """Return the deduplication result for every row added so far; see `exact_duplicates`."""
        content_key = F.struct("snapshot", "digest").alias("content")
        members = self._table("members").select("*", content_key)
        origins = self._table("origins").select(content_key, "origin")
        members = salted_join(
            members, origins, "content", spread=F.col("doc_id"), how="left"
        )
        group_key = F.struct(
            F.coalesce("origin", "snapshot").alias("origin"), "digest"
        ).alias("group")
        sort_key = F.struct(
            (-F.col("chars")).alias("shortness"),
            F.isnull("doc_id").alias("nameless"),
            "doc_id",
        )
        row_counts = materialize(
            members.groupBy(group_key, sort_key.alias("rank")).agg(
                F.count("*").alias("repeats")
            )
        )
        group_stats = row_counts.groupBy("group").agg(
            F.min("rank").alias("best"), F.sum("repeats").alias("group_size")
        )
        ranked = salted_join(
            row_counts,
            materialize(group_stats),
            "group",
            spread=F.col("rank"),
            size="group_size",
        )
        return ranked.withColumn(
            "repeat", F.explode(F.sequence(F.lit(1), "repeats"))
        ).selectExpr(
            "rank.doc_id AS doc_id",
            "best.doc_id AS keep_id",
            "group_size",
            "rank = best AND repeat = 1 AS kept",
            "lower(hex(group.digest)) AS text_sha256",
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/{snapshot.name}/{name}" for snapshot in self.snapshots())
        )

    def _confirmed(
        self, contents: DataFrame, keys: DataFrame, previous: list[Snapshot]
    ) -> DataFrame:
        """Pair each incoming `digest` with every previous `snapshot` that contains identical content."""
        if not previous:
            return self.spark.createDataFrame([], FILTER_HIT_SCHEMA).limit(0)
        by_shard = keys.groupBy("shard").cogroup(
            self._table("filters").groupBy("shard")
        )
        filter_hits = materialize(
            by_shard.applyInArrow(_probe_shard_filters, FILTER_HIT_SCHEMA)
        )
        matches = []
        for snapshot in previous:
            contents_path = f"{self.folder}/{snapshot.name}/contents"
            stored = read_buckets(
                self.spark, contents_path, CONTENT_SCHEMA, "digest", snapshot.buckets
            ).toDF("digest", "stored")
            candidates = with_join_hint(
                filter_hits.where(F.col("snapshot") == snapshot.number),
                choose_join_strategy(filter_hits),
            )
            pairs = contents.join(candidates, "digest").join(
                stored.join(candidates, "digest", "semi"), "digest"
            )
            # Avoid a plain equality: Spark would use it as a join key and shuffle both bucketed tables by text.
            content_matches = F.array_contains(F.array("stored"), F.col("content"))
            matches.append(pairs.where(content_matches).select("digest", "snapshot"))
        return union_all(matches)


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after removing ASCII whitespace; the digest is computed on
    this normalised text. Each group keeps the longest original text, with ties broken by smallest `doc_id`.
    The corpus is loaded into a new `SnapshotStore`; the number of `batches` does not affect the result.

    Null texts are treated as empty, and null ids sort last in ties. Repeated rows are all counted and
    returned, but only one row per group is marked `kept`. Other columns are ignored, texts are never
    truncated, and empty input produces an empty result.
    """
    store = SnapshotStore(docs.sparkSession, new_temp_path(docs.sparkSession))
    for batch in range(batches):
        store.add(docs.where(F.pmod(F.xxhash64("doc_id"), batches) == batch))
    return store.duplicates()


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows kept by `exact_duplicates`, with all their columns.

    Null and blank texts form a single group, so only one of them is kept.
    """
    duplicates = exact_duplicates(docs, batches).where("group_size > 1")
    join_key = F.struct(
        "doc_id", F.sha2(_normalised_content(), 256).alias("text_sha256")
    )
    return keep_representatives(
        docs,
        duplicates.selectExpr("struct(doc_id, text_sha256) AS row", "kept AS leads"),
        join_key,
    )


def _normalised_content() -> Column:
    content = text_or_empty()
    for whitespace_char in WHITESPACE_CHARS:
        content = F.replace(content, F.lit(whitespace_char))
    return content


def _filter_keys(contents: DataFrame, num_shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return contents.select(
        "digest", key.alias("key"), F.pmod(key, num_shards).alias("shard")
    )


def _build_filters(keys: DataFrame, snapshot_number: int) -> DataFrame:
    def build_shard_filter(shard: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.build(shard["key"].to_numpy())
        filter_row = {
            "seed": fuse_filter.seed,
            "segment_bits": fuse_filter.segment_bits,
            "fingerprints": fuse_filter.fingerprints.tobytes(),
        }
        return pa.Table.from_pylist(
            [
                {
                    "shard": shard["shard"][0].as_py(),
                    "snapshot": snapshot_number,
                    **filter_row,
                }
            ]
        )

    return (
        keys.select("shard", "key")
        .groupBy("shard")
        .applyInArrow(build_shard_filter, FILTER_SCHEMA)
    )


def _probe_shard_filters(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    """Probe each snapshot's filter for one shard and return the matching (`digest`, `snapshot`) pairs."""
    keys = incoming["key"].to_numpy()
    hit_mask = np.zeros((len(filters), len(incoming)), bool)
    for index, filter_row in enumerate(filters.to_pylist()):
        fingerprints = np.frombuffer(filter_row["fingerprints"], np.uint16)
        hit_mask[index] = FuseFilter(
            filter_row["seed"], filter_row["segment_bits"], fingerprints
        ).contains(keys)
    filter_indices, digest_indices = np.nonzero(hit_mask)
    return pa.table(
        [
            incoming["digest"].take(digest_indices),
            filters["snapshot"].take(filter_indices),
        ],
        ["digest", "snapshot"],
    )
