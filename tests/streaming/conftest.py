from collections import defaultdict
from functools import partial

import pytest

from cardhouse.sources.warehouse import Draft
from cardhouse.streaming.runner import Sink
from tests.support.rows import read_tables
from tests.support.streams import stream_steps


@pytest.fixture
def sink(warehouse):
    return Sink(warehouse)


@pytest.fixture
def scans(monkeypatch):
    """Record the partitions scanned by micro-batches, keyed by table."""
    original_scan = Draft.scan
    partitions = defaultdict(set)

    def record_scan(draft, table, folders):
        partitions[table] |= {folder.partition for folder in folders}
        return original_scan(draft, table, folders)

    monkeypatch.setattr(Draft, "scan", record_scan)
    return partitions


@pytest.fixture
def inputs(awkward):
    return read_tables(awkward)


@pytest.fixture
def steps(spark, tmp_path):
    return partial(stream_steps, spark, tmp_path)


@pytest.fixture
def replay(steps):
    """Return a function that runs `stream_steps` to completion."""
    return lambda batches, start: list(steps(batches, start))
