"""Synthetic text and small corpora for testing the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé".split()


def prose(seed: int, num_words: int) -> list[str]:
    """Generate random words whose word trigrams are unlikely to occur anywhere else."""
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def text(*parts: list[str]) -> str:
    """Join lists of words into one space-separated string."""
    return " ".join(word for part in parts for word in part)


def split_words(content: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t\n\v\f\r]+", content or "")


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, records, "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and some likely to collide with operator internals, each holding its own name."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*names, "row", "id", "version", "a.b")),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan uses Python workers."""
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))


def run_sql(corpus_dir: Path, table_name: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with one corpus table registered as a view."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(corpus_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
        return connection.sql(statement).to_arrow_table()
