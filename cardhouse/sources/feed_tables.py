"""Readers that map landed feed tables to their staging schemas.

Each row's batch date is parsed from its file name. Rows from undated files are excluded from all batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.feed_text import file_date
from cardhouse.sources.dataset import TableSource
from cardhouse.sources.drop_folder import TEXT_FILE
from cardhouse.tables import BLACKLIST_FEED, TERMINAL_FEED, TXN_FEED


def with_batch_date(df: DataFrame) -> DataFrame:
    # Use explode to block pushdown of the date filter, which would parse every file name twice.
    return df.withColumn("batch_date", F.explode(F.array(file_date()))).where(
        "batch_date IS NOT NULL"
    )


def read_transaction_feed(tables: TableSource) -> DataFrame:
    """Read the lines of complete transaction files. Partially copied files have a different extension."""
    return with_batch_date(
        tables.read(TXN_FEED).where(F.col("file_name").endswith(TEXT_FILE))
    )


def read_terminal_feed(tables: TableSource) -> DataFrame:
    return with_batch_date(tables.read(TERMINAL_FEED))


def read_all_blacklist_entries(tables: TableSource) -> DataFrame:
    """Read all blacklist rows, including those from undated files, with the warehouse's column names."""
    return tables.read(BLACKLIST_FEED).withColumnsRenamed(
        {"passport": "passport_num", "entry_date": "entry_dt"}
    )


def read_blacklist_feed(tables: TableSource) -> DataFrame:
    return with_batch_date(read_all_blacklist_entries(tables))
