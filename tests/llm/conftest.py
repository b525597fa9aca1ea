from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.settings import changed_settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
