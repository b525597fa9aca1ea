"""Deduplicate lines across documents using a log-structured index of line hashes.

Uses only DataFrame and SQL functions, so no Python runs on the executors.
"""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.llm.common.buckets import published, read_buckets, write_buckets
from cardhouse.llm.common.documents import (
    WHITESPACE_CHARS,
    apply_decisions,
    select_keyed_texts,
    struct_of,
    text_or_empty,
)
from cardhouse.llm.common.hot_groups import salted_join
from cardhouse.runtime.files import FileSystemClient
from cardhouse.runtime.scratch import materialize, new_temp_path
from cardhouse.runtime.sizes import get_shuffle_partitions

RUN_SCHEMA = "line_hash binary, documents long, keeper long"


@dataclass(frozen=True)
class LineRule:
    """Boilerplate thresholds: a line key needs at least `min_chars` code points and `min_documents` documents."""

    min_chars: int = 20
    min_documents: int = 3


@dataclass(frozen=True)
class Run:
    """An immutable, sorted table of the index entries added by batches `first` through `last`."""

    level: int
    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        return (
            f"level{self.level}-batches{self.first}to{self.last}-buckets{self.buckets}"
        )

    def supersedes(self, other: "Run") -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """An LSM index mapping each line hash to its document count (`documents`) and largest `doc_id` (`keeper`).

    Each new batch is sort-merge anti-joined against the existing runs to skip known boilerplate whose
    `keeper` would not change, and the remainder is written as a level 0 run. Once a level has `fanout`
    runs, they are compacted into one run at the next level, so a batch joins a logarithmic number of
    runs. Runs are bucketed by hash, so these joins never shuffle them. A run becomes visible only when
    fully written; superseded runs stay on disk. All rows for a `doc_id` must arrive in the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: LineRule = LineRule(),
        fanout: int = 4,
    ):
        if fanout < 2:
            raise ValueError("compaction needs a fanout of at least 2")
        self.spark = spark
        self.rule = rule
        self.fanout = fanout
        self.storage = FileSystemClient(spark)
        self.folder = self.storage.absolute(path)

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        names = (
            name for name in self.storage.names(self.folder) if name.startswith("level")
        )
        stored_runs = [Run(*map(int, re.findall(r"\d+", name))) for name in names]
        active_runs = (
            run
            for run in stored_runs
            if not any(other.supersedes(run) for other in stored_runs)
        )
        return sorted(active_runs, key=lambda run: run.first)

    def add(self, lines: DataFrame) -> None:
        """Index a batch of `hash_lines` output."""
        runs = self.runs()
        line_docs = lines.select(
            "line_hash", F.col("row.doc_id").cast("long").alias("doc_id")
        ).distinct()
        new_entries = line_docs.groupBy("line_hash").agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        for run in runs:
            boilerplate = (
                self._read(run)
                .where(F.col("documents") >= self.rule.min_documents)
                .hint("merge")
            )
            new_entries = new_entries.join(
                boilerplate,
                (new_entries.line_hash == boilerplate.line_hash)
                & (new_entries.keeper < boilerplate.keeper),
                "anti",
            )
        batch_id, num_buckets = (
            (runs[-1].last + 1, runs[-1].buckets)
            if runs
            else (0, get_shuffle_partitions(lines))
        )
        self._write(Run(0, batch_id, batch_id, num_buckets), new_entries)
        self._compact()

    def boilerplate(self) -> DataFrame:
        """Return the `line_hash` and `keeper` of each line found in at least `min_documents` indexed documents."""
        if not (runs := self.runs()):
            return self.spark.createDataFrame([], RUN_SCHEMA).drop("documents")
        return (
            self._merged(runs)
            .where(F.col("documents") >= self.rule.min_documents)
            .drop("documents")
        )

    def strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove boilerplate from documents, given their `hash_lines` output. See `dedup_lines` for the columns."""
        matched_lines = salted_join(
            lines, materialize(self.boilerplate()), "line_hash", spread=F.col("row")
        )
        lines_to_drop = matched_lines.where(
            ~F.col("row.doc_id").eqNullSafe(F.col("keeper"))
        )
        decisions = materialize(
            lines_to_drop.groupBy("row").agg(F.collect_set("line_no").alias("dropped"))
        )
        return apply_decisions(
            docs, decisions, lambda decision: _remove_lines(decision["dropped"])
        )

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs() if run.level == level])
            >= self.fanout
        ):
            level += 1
            self._write(
                Run(
                    level,
                    level_runs[0].first,
                    level_runs[-1].last,
                    level_runs[0].buckets,
                ),
                self._merged(level_runs),
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Avoid a union of bucketed scans: Spark 4.1 plans it as co-partitioned but executes it as a concatenation.
        paths = (f"{self.folder}/{run.name}" for run in runs)
        entries = (
            self.spark.read.schema(RUN_SCHEMA).parquet(*paths).groupBy("line_hash")
        )
        return entries.agg(
            F.sum("documents").alias("documents"), F.max("keeper").alias("keeper")
        )

    def _read(self, run: Run) -> DataFrame:
        return read_buckets(
            self.spark,
            f"{self.folder}/{run.name}",
            RUN_SCHEMA,
            "line_hash",
            run.buckets,
        )

    def _write(self, run: Run, entries: DataFrame) -> None:
        with published(self.spark, self.folder, run.name) as staging_path:
            write_buckets(entries, staging_path, "line_hash", run.buckets)


def hash_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return the `row`, `line_no` and 128-bit `line_hash` of each line whose key meets `rule.min_chars`."""
    lines = select_keyed_texts(docs).select(
        "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    keyed_lines = lines.withColumn(
        "key", F.btrim("line", F.lit(WHITESPACE_CHARS))
    ).where(F.length("key") >= rule.min_chars)
    # `lower` is much faster than `translate`, but on non-ASCII text it would lowercase more than A-Z.
    normalized_key = F.when(
        F.length("key") == F.octet_length("key"), F.lower("key")
    ).otherwise(F.translate("key", string.ascii_uppercase, string.ascii_lowercase))
    return keyed_lines.select(
        "row", "line_no", F.unhex(F.md5(normalized_key)).alias("line_hash")
    )


def dedup_lines(
    docs: DataFrame, rule: LineRule = LineRule(), batches: int = 3, fanout: int = 2
) -> DataFrame:
    """Remove boilerplate lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Texts are split on line feeds. A line's key is the line with surrounding whitespace trimmed and
    A-Z lowercased. Lines with a boilerplate key are all kept in the largest `doc_id` containing that
    key and removed from every other document. The corpus is loaded into a new `LineIndex` in the given
    number of `batches`, which does not affect the result.

    A null or empty text counts as one empty line and yields an empty string. Rows with the same
    `doc_id`, including duplicate rows, count as one document, and a null ID sorts lowest. See the
    package docs for handling of empty tables, long texts and other columns.
    """
    lines = materialize(hash_lines(docs, rule))
    index = LineIndex(docs.sparkSession, new_temp_path(docs.sparkSession), rule, fanout)
    for batch_id in range(batches):
        index.add(lines.where(F.pmod(F.xxhash64("row.doc_id"), batches) == batch_id))
    return index.strip(docs, lines)


def _remove_lines(dropped_line_nos: Column) -> Column:
    lines = F.split(text_or_empty(), "\n")

    def join_remaining_lines(line_array: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), dropped_line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: F.get(line_array, line_no)),
            "\n",
        )

    # Bind the array to a lambda argument so the text is split once, not once per remaining line.
    cleaned_text = F.transform(F.array(lines), join_remaining_lines)[0]
    return struct_of(
        {
            "text": F.when(dropped_line_nos.isNull(), text_or_empty()).otherwise(
                cleaned_text
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped_line_nos), F.lit(0)).cast(
                "long"
            ),
        }
    )
