"""PII detection using pattern matching and a skip-chain conditional random field."""

from cardhouse.llm.pii.examples import planted_examples
from cardhouse.llm.pii.patterns import BASE_KINDS, Span
from cardhouse.llm.pii.tagging import Tagger, find_personal_data, redact_personal_data

__all__ = [
    "BASE_KINDS",
    "Span",
    "Tagger",
    "find_personal_data",
    "planted_examples",
    "redact_personal_data",
]
