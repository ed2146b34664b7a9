"""Shared helpers for the corpus operators: table schemas, word tokenization and document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    xxhash64,
)

from spokewise.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}

# A word is a run of anything but ASCII whitespace. ``bytes.split()`` tokenizes UTF-8 text the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The columns returned by ``identity``.
KEY_COLUMNS = ("id", "version")
_MAX_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(corpus_dir, name))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an array of words. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def count_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of a pattern (words by default) in the text. Null gives 0."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def identity(content: Column | str = "text") -> list[Column]:
    """Return non-null join keys for documents.

    ``id`` is the ``doc_id``, with nulls sorted last. ``version`` is a content hash that disambiguates duplicate ids.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return [doc_id.alias("id"), xxhash64(content).alias("version")]


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return struct("*").alias("row")


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the smallest hashes, with the hash in a ``lot`` column.

    An initial scan estimates the hash cutoff, so only about twice the sample size is shuffled.
    A plain top-k would send ``size`` rows from every partition to one task.
    """
    hashed_df = df.withColumn("lot", xxhash64("*"))
    distinct_count = hashed_df.agg(approx_count_distinct("lot")).first()[0]
    fraction = min((2 * size + 50) / max(distinct_count, 1), 1)
    candidates_df = hashed_df.where(col("lot") <= int(fraction * 2**64) - 2**63 - 1)
    return candidates_df.distinct().orderBy("lot").limit(size)


def with_columns_evaluated_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The optimizer inlines a plain projection into the filters and array lambdas that use it, where it
    would be re-evaluated for every element. A generator acts as an optimization barrier.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
