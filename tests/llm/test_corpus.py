"""Tests for the utilities shared by the corpus operators."""

import pytest
from pyspark.sql.functions import col, xxhash64

from spokewise.llm.corpus import hash_sample
from tests.support import rows


@pytest.mark.parametrize(("distinct", "size"), [(0, 5), (3, 5), (5000, 1), (5000, 100)])
def test_hash_sample_returns_distinct_rows_with_smallest_hashes(spark, distinct, size):
    pages = spark.range(distinct).select(col("id").cast("string").alias("html"))
    expected = rows(pages.select(xxhash64("html"), "html"))[:size]
    assert rows(hash_sample(pages.union(pages), size).select("lot", "html")) == expected
