"""Shard a corpus so that small run-length indexes find the same duplicates as a single global index.

Identical windows have the same anchor, so only segments that share an anchor need to be co-located.
Anchors that occur once are dropped without shuffling any text, and identical segments are indexed
once. If an anchor has too many distinct segments for one shard, they are split again with longer,
more selective anchors.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import (
    apply_decisions,
    select_keyed_texts,
    text_or_empty,
)
from cardhouse.llm.common.hot_groups import salted_join
from cardhouse.llm.common.steps import stored_step
from cardhouse.llm.common.tasks import (
    arrow_type,
    map_batches,
    iter_batch_slices,
    make_text_udf,
)
from cardhouse.llm.substring_dedup.run_length_index import RunLengthIndex
from cardhouse.llm.substring_dedup.segments import WORD_BYTES, split_into_segments
from cardhouse.operators.joins import union_all
from cardhouse.runtime.scratch import materialize
from cardhouse.runtime.sizes import (
    with_join_hint,
    choose_join_strategy,
    get_shuffle_partitions,
)

SHARD_BYTES = 1 << 18
ANCHOR_GROUP_BYTES = 1 << 20
SEGMENT_SCHEMA = "start int, length int, anchor long, digest long, periodic boolean"
REMOVAL_SCHEMA = "kept binary, removed array<struct<start: int, end: int>>, n_bytes long, n_removed long"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, group_bytes: int = ANCHOR_GROUP_BYTES
) -> DataFrame:
    """Remove duplicate substrings, adding `kept` bytes, merged `removed` byte ranges, `n_bytes` and `n_removed`.

    A byte of the UTF-8 text is removed if it is in a substring of length `min_bytes` that also occurs
    at another position, in the same document or a different one. Matches never cross document
    boundaries. `kept` is binary because a removed range may split a multi-byte character.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Every occurrence
    is removed, so there is no tie-breaking: duplicate rows match each other and all lose their text.
    See the package documentation for the handling of null ids, long texts, empty tables and extra columns.
    """
    remove_udf = make_text_udf(
        docs.sparkSession, REMOVAL_SCHEMA, partial(map, _remove_spans)
    )
    decisions = repeated_spans(docs, min_bytes, group_bytes)
    return apply_decisions(
        docs,
        decisions,
        lambda decision: remove_udf(text_or_empty().cast("binary"), decision["spans"]),
    )


@stored_step
def repeated_spans(
    docs: DataFrame, min_bytes: int, group_bytes: int = ANCHOR_GROUP_BYTES
) -> DataFrame:
    """Return each `row` that has duplicate substrings, with their sorted, possibly overlapping `spans`.

    `group_bytes` caps the bytes a single anchor contributes to a shard; it does not affect the result.
    """
    if not WORD_BYTES <= min_bytes <= group_bytes // 2:
        raise ValueError(
            f"min_bytes must lie between {WORD_BYTES} and {group_bytes // 2}"
        )
    passages = select_keyed_texts(docs).select(
        _place(F.col("row"), F.lit(0)), F.col("text").cast("binary").alias("bytes")
    )
    fits_in_shard = F.col("variants") <= group_bytes // (2 * min_bytes)
    span_dfs = []
    for anchor_bytes in _anchor_lengths(min_bytes):
        segments = _find_candidate_segments(passages, min_bytes, anchor_bytes)
        variants = _count_variants(segments)
        duplicates = variants.where("copies > 1").drop("cut")
        span_dfs.append(
            _to_document_spans(
                salted_join(
                    segments, duplicates, "variant", F.col("cut"), "copies"
                ).select("cut.*")
            )
        )
        unresolved = _unresolved_passages(variants, passages)
        span_dfs.append(_find_long_matches(unresolved.where(fits_in_shard), min_bytes))
        passages = unresolved.where(~fits_in_shard).select("place", "bytes")
        if passages.isEmpty():
            break
    return (
        union_all(span_dfs)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths, ending at the window size, where each anchor has one distinct segment."""
    return sorted({max(window // 6, WORD_BYTES), window - window // 12, window})


def _place(row: Column, offset: Column) -> Column:
    """Build the `place` struct that locates a passage by document row and byte offset."""
    return F.struct(row.alias("row"), offset.alias("offset")).alias("place")


def _to_document_spans(passage_spans: DataFrame) -> DataFrame:
    """Convert `start` and `length`, relative to the passage at `place`, into a document byte range."""
    return passage_spans.selectExpr(
        "place.row",
        "place.offset + start AS start",
        "place.offset + start + length AS end",
    )


@stored_step
def _find_candidate_segments(
    passages: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the content key (`variant`) and location (`cut`) of each segment that may contain a duplicate."""
    segment_list_type = pa.list_(arrow_type(SEGMENT_SCHEMA))

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["bytes"], 1 << 20)
        ):
            segment_lists = [
                list(split_into_segments(text, window, anchor_bytes))
                for text in chunk["bytes"].to_pylist()
            ]
            segment_array = pa.array(segment_lists, segment_list_type)
            locations = chunk["place"].take(segment_array.value_parent_indices())
            yield pa.RecordBatch.from_struct_array(
                segment_array.flatten()
            ).append_column("place", locations)

    segments = materialize(
        map_batches(
            passages,
            f"{SEGMENT_SCHEMA}, place {dict(passages.dtypes)['place']}",
            split_passages,
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("uses"), F.bool_or("periodic").alias("loops")
    )
    candidate_anchors = materialize(anchor_stats.where("uses > 1 OR loops"))
    return salted_join(
        segments, candidate_anchors, "anchor", F.struct("place", "start"), "uses"
    ).select(
        F.struct("anchor", "digest", "periodic").alias("variant"),
        F.struct("place", "start", "length").alias("cut"),
    )


@stored_step
def _count_variants(segments: DataFrame) -> DataFrame:
    return segments.groupBy("variant").agg(
        F.count("*").alias("copies"), F.min("cut").alias("cut")
    )


@stored_step
def _unresolved_passages(variants: DataFrame, passages: DataFrame) -> DataFrame:
    """Extract the bytes of one segment per variant, for anchors not fully resolved by exact segment matches."""
    variants = variants.select("variant.*", "copies", "cut.*")
    anchor_stats = variants.groupBy("anchor").agg(
        F.count("*").alias("variants"),
        F.min("copies").alias("fewest"),
        F.bool_or("periodic").alias("loops"),
    )
    unresolved_anchors = materialize(
        anchor_stats.where("fewest = 1 AND (variants > 1 OR loops)").select(
            "anchor", "variants"
        )
    )
    by_passage = salted_join(
        variants, unresolved_anchors, "anchor", F.col("digest"), "variants"
    ).groupBy("place")
    spans = materialize(
        by_passage.agg(
            F.collect_list(F.struct("start", "length", "anchor", "variants")).alias(
                "cuts"
            )
        )
    )

    def extract_passage(text: Column, span: Column) -> Column:
        location = _place(F.col("place.row"), F.col("place.offset") + span["start"])
        content = F.substring(text, span["start"] + 1, span["length"]).alias("bytes")
        return F.struct(
            location,
            content,
            span["anchor"].alias("anchor"),
            span["variants"].alias("variants"),
        )

    # Bind the text to a lambda argument so it is copied out of the row once rather than once per span.
    extracted = F.transform(
        F.array("bytes"),
        lambda text: F.transform("cuts", lambda span: extract_passage(text, span)),
    )[0]
    return passages.join(
        with_join_hint(spans, choose_join_strategy(spans)), "place"
    ).select(F.inline(extracted))


def _find_long_matches(passages: DataFrame, window: int) -> DataFrame:
    """Index each shard of passages and return the spans covered by matches of at least `window` bytes."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            locations, starts, lengths = [], [], []
            for location, match_lengths in zip(
                shard.values(), RunLengthIndex.build(list(shard)).matching_statistics()
            ):
                boundaries = np.flatnonzero(
                    np.diff(match_lengths >= window, prepend=False, append=False)
                ).tolist()
                for start, end in zip(boundaries[::2], boundaries[1::2]):
                    locations.append(location)
                    starts.append(start)
                    lengths.append(end - start + window - 1)
            if locations:
                columns = [
                    pa.array(locations),
                    pa.array(starts, pa.int32()),
                    pa.array(lengths, pa.int32()),
                ]
                yield pa.record_batch(columns, ["place", "start", "length"])

    by_anchor = passages.select("anchor", "bytes", "place").repartition(
        get_shuffle_partitions(passages), "anchor"
    )
    schema = f"place {dict(passages.dtypes)['place']}, start int, length int"
    return _to_document_spans(
        map_batches(by_anchor.sortWithinPartitions("anchor"), schema, find_matches)
    )


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[bytes, pa.Scalar]]:
    """Yield shards that map passages to their locations, never splitting an anchor group across shards."""
    rows = (
        zip(batch["anchor"].to_pylist(), batch["bytes"].to_pylist(), batch["place"])
        for batch in batches
    )
    shard, size = {}, 0
    for _, group in itertools.groupby(
        itertools.chain.from_iterable(rows), itemgetter(0)
    ):
        for _, passage, location in group:
            shard[passage] = location
            size += len(passage)
        if size >= SHARD_BYTES:
            yield shard
            shard, size = {}, 0
    if shard:
        yield shard


def _remove_spans(
    text: bytes, spans: Iterable[dict] | None
) -> tuple[bytes, list[tuple[int, int]], int, int]:
    boundaries: list[int] = []
    for span in spans or ():
        if boundaries and span["start"] <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], span["end"])
        else:
            boundaries += span["start"], span["end"]
    starts, ends = boundaries[::2], boundaries[1::2]
    remaining_bytes = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return (
        remaining_bytes,
        list(zip(starts, ends)),
        len(text),
        len(text) - len(remaining_bytes),
    )
