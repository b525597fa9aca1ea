"""Deduplication of long substrings using matching statistics on run-length BWT indexes."""

from cardhouse.llm.substring_dedup.repeats import remove_repeats, repeated_spans

__all__ = ["remove_repeats", "repeated_spans"]
