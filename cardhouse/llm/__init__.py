"""Text corpus preparation for language-model training: extraction, filtering, deduplication and mixing.

Operators take document DataFrames with at least `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and a null `doc_id` as a regular ID value;
- each input row produces one output row, including duplicates, and empty input produces empty output;
- other columns pass through, except that a result column replaces any column of the same name;
- texts are never truncated, regardless of length.
"""
