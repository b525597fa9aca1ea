"""Test timelines, sliding windows and sessionization against plain Python reference implementations."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardhouse.functions.times import HOUR, MINUTE, to_micros
from cardhouse.operators.cuts import SliceBoundary, min_boundary_gap
from cardhouse.operators.sliding import (
    TrailingWindow,
    trailing_measures,
    flag_nearby_changes,
    with_distinct_counts,
)
from cardhouse.operators.spans import as_spans, merge_spans
from cardhouse.operators.timeline import Timeline
from cardhouse.tables import COUNT, TEXT, TIME, Table
from tests.support.rows import assert_rows, frame, collect_values
from tests.support.rules_by_hand import group_rows

EVENTS = Table(
    "events", {"id": TEXT, "key": TEXT, "at": TIME, "colour": TEXT, "size": COUNT}
)


@pytest.fixture(scope="module")
def events():
    """Generate bursty events around the Unix epoch with two hot keys, many sparse keys, nulls and tied timestamps."""
    rng = random.Random(5)

    def make_event(event_id):
        minutes = rng.choice([0, rng.randint(-30, 30), 10 * rng.randint(-90, 90)])
        return {
            "id": str(event_id),
            "key": rng.choice(
                ["hot", "hot", "hot", "warm", "warm", f"quiet {rng.randint(0, 9)}"]
            ),
            "at": datetime(1970, 1, 1)
            + timedelta(minutes=minutes, microseconds=rng.choice([0, 0, 0, 1])),
            "colour": rng.choice(["red"] * 8 + [None, None, "green", "blue"]),
            "size": rng.choice([None, -1, 2, 30]),
        }

    return [make_event(event_id) for event_id in range(400)]


@pytest.fixture(
    params=["uncut", "long slices", "short slices", "cut within an instant"]
)
def timeline(request, spark, events, as_if_large):
    base_timeline = Timeline.of(frame(spark, EVENTS, events), ["key"], "at", "id")
    boundaries_by_case = {
        "uncut": (),
        "long slices": tuple(
            SliceBoundary(to_micros(hours * HOUR), "") for hours in (-5, 0, 6)
        ),
        "short slices": tuple(
            SliceBoundary(to_micros(minutes * MINUTE), "")
            for minutes in range(-100, 100, 5)
        ),
        "cut within an instant": base_timeline.cuts,
    }
    return replace(base_timeline, cuts=boundaries_by_case[request.param])


def get_events_in_window(events, event, start, end):
    return [
        other
        for other in events
        if other["key"] == event["key"] and start <= other["at"] - event["at"] <= end
    ]


def colours(events):
    return len({event["colour"] for event in events} - {None})


@pytest.mark.usefixtures("as_if_large")
def test_slices_only_hot_keys_and_bounds_group_size(spark, events):
    timeline = Timeline.of(frame(spark, EVENTS, events), ["key"], "at", "id")
    group_counts_df = timeline.with_context().groupBy(*timeline.groups).count()

    assert (len(timeline.busy_keys), min_boundary_gap(timeline.cuts)) == (2, 0)
    assert max(collect_values(group_counts_df, "count")) < 20
    assert collect_values(group_counts_df, "key").count("quiet 0") == 1


def test_small_input_skips_skew_detection(spark, events):
    assert Timeline.of(frame(spark, EVENTS, events), ["key"], "at", "id").cuts == ()


def test_lag_spans_any_number_of_slices(timeline, events):
    df = timeline.with_context(timeline.preceding_rows(8))
    df = df.withColumn("earlier", F.lag("id", 8).over(timeline.in_order()))
    expected = []
    for key_events in group_rows(events, "key").values():
        ids = [
            event["id"]
            for event in sorted(
                key_events, key=lambda event: (event["at"], event["id"])
            )
        ]
        expected += [
            {"id": event_id, "earlier": lagged_id}
            for event_id, lagged_id in zip(ids, [None] * 8 + ids)
        ]

    assert_rows(timeline.without_context(df).select("id", "earlier"), expected)


def test_distinct_counts_and_change_flags_span_slice_boundaries(timeline, events):
    window_length = 20 * MINUTE
    timeline = replace(timeline, reach=window_length)
    df = timeline.with_context(timeline.nearby_values("colour"))
    df = with_distinct_counts(
        timeline, df, "colour", {"before": -window_length, "after": window_length}
    )
    df = flag_nearby_changes(timeline, df, "colour", "changes", window_length)
    expected = []
    for event in events:
        before, after = (
            colours(get_events_in_window(events, event, start, start + window_length))
            for start in (-window_length, timedelta(0))
        )
        expected.append(
            event
            | {"before": before, "after": after, "changes": max(before, after) > 1}
        )

    assert_rows(
        timeline.without_context(df).select("id", "before", "after", "changes"),
        expected,
    )


def test_trailing_measures_include_both_bounds(timeline, events):
    sum_windows = {
        "short": TrailingWindow("size", 10 * MINUTE),
        "long": TrailingWindow("size", 5 * HOUR),
    }
    result_df = trailing_measures(
        timeline, ["id"], sum_windows, {"colours": TrailingWindow("colour", HOUR)}
    )

    def compute_expected_measures(event):
        events_by_window = {
            name: get_events_in_window(events, event, -window.length, timedelta(0))
            for name, window in sum_windows.items()
        }
        totals = {
            name: sum(row["size"] or 0 for row in rows)
            for name, rows in events_by_window.items()
        }
        return (
            event
            | totals
            | {
                "colours": colours(
                    get_events_in_window(events, event, -HOUR, timedelta(0))
                )
            }
        )

    assert_rows(result_df, map(compute_expected_measures, events))


def test_single_pass_and_incremental_merges_produce_same_sessions(spark, events):
    gap, expected = 20 * MINUTE, []
    for event in sorted(events, key=lambda event: (event["key"], event["at"])):
        if (
            not expected
            or expected[-1]["key"] != event["key"]
            or event["at"] - expected[-1]["end_dt"] > gap
        ):
            expected.append({"key": event["key"], "start_dt": event["at"], "rows": 0})
        expected[-1].update(end_dt=event["at"], rows=expected[-1]["rows"] + 1)

    def merge(df):
        return merge_spans(df, ["key"], gap, ["rows"])

    spans_df = as_spans(frame(spark, EVENTS, events), "at").withColumn("rows", F.lit(1))
    assert_rows(merge(spans_df), expected)
    assert_rows(
        merge(
            merge(spans_df.where("id < 150")).union(merge(spans_df.where("id >= 150")))
        ),
        expected,
    )
