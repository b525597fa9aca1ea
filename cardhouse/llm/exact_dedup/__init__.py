"""Exact deduplication against immutable snapshots, using binary fuse filters as a prefilter."""

from cardhouse.llm.exact_dedup.snapshots import (
    SnapshotStore,
    drop_exact_duplicates,
    exact_duplicates,
)

__all__ = ["SnapshotStore", "drop_exact_duplicates", "exact_duplicates"]
