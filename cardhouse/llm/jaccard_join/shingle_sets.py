"""Build each document's shingle set, sorted in a global order by ascending frequency.

Frequencies are counted over the whole corpus. Shingles far outnumber documents, so they are shuffled
as packed arrays: each chunk of documents emits partial counts by hash bucket, and each bucket returns
frequency levels for the shingles that occur more than once. A shingle is shuffled once per chunk,
regardless of its frequency.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.common.documents import select_keyed_texts
from cardhouse.llm.common.hashing import Words, hash_shingles, non_blank_alphabet
from cardhouse.llm.common.steps import stored_step
from cardhouse.llm.common.tasks import arrow_type, iter_batch_slices, distribute_package
from cardhouse.runtime.sizes import get_shuffle_partitions

CHUNK_BYTES = 6 << 20
ROW_BYTES = 100
# A token packs a log-scaled frequency level into the high byte and the shingle hash into the remaining bits.
HASH_BITS = 56
LEVELS_PER_DOUBLING = 3
COUNT_SCHEMA = "chunk int, bucket int, keys binary, counts binary"
LEVEL_SCHEMA = "chunk int, bucket int, keys binary, levels binary"
SET_SCHEMA = "size long, set_id binary, tokens binary, prefix array<long>, parity long"


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the threshold must be from 1 to 100 percent"
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length. Matching sets always share a token within their prefixes."""
        return size - math.ceil(size * self.percent / 100) + 1

    def is_reached(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap meet the threshold. Accepts numbers or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


@stored_step
def ordered_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's `row` and shingle set `size`, plus four columns populated only for match candidates.

    These are `set_id`, a digest of the set; `tokens`, packed in ascending order; their `prefix`; and
    `parity`, a bitmap of the token count parity in 64 hash classes. Shingles that occur only once sort
    first and cannot match, so their tokens are omitted. Most prefixes contain only such shingles.
    """
    distribute_package(docs.sparkSession)
    texts = select_keyed_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs)
    num_chunks = max(math.ceil(total_bytes / CHUNK_BYTES), num_partitions)
    # Partition chunks and buckets by ID, since hash partitioning so few keys would cause skew. The
    # counting and sorting stages reuse the same shuffle of the texts.
    chunk_id = F.pmod(F.xxhash64("row"), num_chunks).cast("int")
    chunked = texts.withColumn("chunk", chunk_id).repartitionById(
        num_partitions, "chunk"
    )
    counts = chunked.groupBy("chunk").applyInArrow(
        lambda chunk: _count_chunk(chunk, similarity, num_chunks), COUNT_SCHEMA
    )
    buckets = counts.repartitionById(num_partitions, "bucket").groupBy("bucket")
    levels = buckets.applyInArrow(
        _aggregate_bucket_counts, LEVEL_SCHEMA
    ).repartitionById(num_partitions, "chunk")
    schema = f"row {dict(texts.dtypes)['row']}, {SET_SCHEMA}"
    arrow_schema = pa.schema(arrow_type(schema))

    def build_sorted_sets(chunk: pa.Table, chunk_levels: pa.Table) -> pa.Table:
        sets = pa.Table.from_pylist(
            _sort_chunk_tokens(chunk, chunk_levels, similarity, num_chunks),
            arrow_schema,
        )
        return sets.set_column(0, "row", chunk["row"]).cast(arrow_schema)

    return (
        chunked.groupBy("chunk")
        .cogroup(levels.groupBy("chunk"))
        .applyInArrow(build_sorted_sets, schema)
    )


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    sets = []
    for batch_slice in iter_batch_slices(texts):
        for words in Words.of(
            texts[batch_slice].to_pylist(), non_blank_alphabet()
        ).by_text():
            shingles = np.sort(hash_shingles(words, width))
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
    return sets


def _frequency_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack a bucket ID above the low 32 bits of each hash. Key collisions only overestimate frequencies."""
    bucket = ((shingles >> 32) * num_buckets) >> 32
    return (bucket << 32) | (shingles & 0xFFFFFFFF)


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a column of packed arrays."""
    arrays = column.to_pylist()
    return (
        np.frombuffer(b"".join(arrays), dtype),
        np.cumsum([0, *map(len, arrays)]) // np.dtype(dtype).itemsize,
    )


def _count_chunk(chunk: pa.Table, similarity: Similarity, num_buckets: int) -> pa.Table:
    shingles = np.concatenate(_shingle_sets(chunk["text"], similarity.width))
    keys, counts = np.unique(_frequency_keys(shingles, num_buckets), return_counts=True)
    bucket_ids, sizes = np.unique(keys >> 32, return_counts=True)
    offsets = np.append(0, np.cumsum(sizes))
    return pa.table(
        {
            "chunk": np.full(len(bucket_ids), chunk["chunk"][0].as_py(), np.int32),
            "bucket": bucket_ids.astype(np.int32),
            "keys": _pack_arrays(keys.astype(np.uint32), offsets),
            "counts": _pack_arrays(counts.astype(np.uint32), offsets),
        }
    )


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, offsets = _unpack_arrays(bucket["keys"], np.uint32)
    key_ids = pd.factorize(keys)[0]
    totals = np.bincount(key_ids, _unpack_arrays(bucket["counts"], np.uint32)[0])[
        key_ids
    ]
    shared_idx = np.flatnonzero(totals > 1)
    offsets = shared_idx.searchsorted(offsets)
    levels = (LEVELS_PER_DOUBLING * np.log2(totals[shared_idx])).astype(np.uint8)
    packed_columns = {
        "keys": _pack_arrays(keys[shared_idx], offsets),
        "levels": _pack_arrays(levels, offsets),
    }
    return pa.table(
        {"chunk": bucket["chunk"], "bucket": bucket["bucket"], **packed_columns}
    ).filter(np.diff(offsets) > 0)


def _sort_chunk_tokens(
    chunk: pa.Table, chunk_levels: pa.Table, similarity: Similarity, num_buckets: int
) -> list[dict]:
    sets = _shingle_sets(chunk["text"], similarity.width)
    shingles, sizes = np.concatenate(sets), [len(shingles) for shingles in sets]
    keys, offsets = _unpack_arrays(chunk_levels["keys"], np.uint32)
    shared_keys = pd.Index(
        np.repeat(chunk_levels["bucket"].to_numpy().astype(np.uint64), np.diff(offsets))
        << 32
        | keys
    )
    levels = np.append(_unpack_arrays(chunk_levels["levels"], np.uint8)[0], 0)[
        shared_keys.get_indexer(_frequency_keys(shingles, num_buckets))
    ]
    all_tokens = (levels << HASH_BITS) | (shingles >> (64 - HASH_BITS)).view(np.int64)
    return [
        _build_set_record(tokens, similarity)
        for tokens in np.split(all_tokens, np.cumsum(sizes)[:-1])
    ]


def _build_set_record(tokens: np.ndarray, similarity: Similarity) -> dict:
    shared_tokens = tokens[(tokens >> HASH_BITS) > 0]
    num_prefix_tokens = similarity.prefix_length(len(tokens)) - (
        len(tokens) - len(shared_tokens)
    )
    if num_prefix_tokens <= 0 or not len(shared_tokens):
        return {"size": len(tokens)}
    shared_tokens.sort()
    return {
        "size": len(tokens),
        "set_id": xxhash.xxh3_128_digest(tokens.tobytes()),
        "tokens": shared_tokens.tobytes(),
        "prefix": shared_tokens[:num_prefix_tokens],
        "parity": np.bitwise_xor.reduce(1 << (shared_tokens % 64)),
    }
