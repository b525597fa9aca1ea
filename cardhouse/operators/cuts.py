"""Time slice boundaries and the assignment of rows to slices."""

import json
import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SliceBoundary(NamedTuple):
    """The start of a slice. `event_id` is a tiebreaker, used only if a hot timestamp has multiple boundaries."""

    micros: int
    event_id: str


def min_boundary_gap(boundaries: Sequence[SliceBoundary]) -> float:
    """Return the smallest gap, in microseconds, between consecutive sorted boundaries."""
    return min(
        (later.micros - earlier.micros for earlier, later in pairwise(boundaries)),
        default=math.inf,
    )


def with_slice_number(
    df: DataFrame,
    boundaries: Sequence[SliceBoundary],
    output_col: str,
    micros: Column,
    event_id: str = "NULL",
) -> DataFrame:
    """Add the count of sorted `boundaries` at or before each row's timestamp and id, or 0 for a null timestamp."""
    timestamps = [float(boundary.micros) for boundary in boundaries]
    if len(set(timestamps)) < len(timestamps):
        sort_key = F.struct(
            micros.alias("micros"), F.expr(f"CAST({event_id} AS STRING) AS event_id")
        )
        return df.withColumn(output_col, _binary_search(boundaries, sort_key))
    bucketizer = Bucketizer(
        splits=[-math.inf, *timestamps, math.inf], inputCol="_at", outputCol=output_col
    )
    bucketed = bucketizer.transform(df.withColumn("_at", micros))
    return bucketed.withColumn(
        output_col, F.expr(f"coalesce(int({output_col}), 0)")
    ).drop("_at")


def _binary_search(boundaries: Sequence[SliceBoundary], sort_key: Column) -> Column:
    boundaries_json = json.dumps([boundary._asdict() for boundary in boundaries])
    boundary_array = F.from_json(
        F.lit(boundaries_json), "array<struct<micros: bigint, event_id: string>>"
    )
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + stride) <= sort_key, index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
