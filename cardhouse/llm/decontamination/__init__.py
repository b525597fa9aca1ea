"""Benchmark contamination detection using SimHash over item-sized sliding windows."""

from cardhouse.llm.decontamination.leaks import decontaminate, find_leaks
from cardhouse.llm.decontamination.search import LeakRule

__all__ = ["LeakRule", "decontaminate", "find_leaks"]
