"""Structured Streaming jobs that run the loads and fraud rules to keep warehouse tables up to date.

Card transactions arrive days late and none may be dropped, so watermarks cannot be used to evict state
from Spark's state store. The jobs keep their state in partitioned tables instead. Each micro-batch reads
only the hours or buckets that its rows can affect, and appends only the changes.

The rules expect deduplicated transactions, as stored in the fact table; `loads` handles deduplication.
"""
