"""Helpers for inspecting Spark query plans."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]
