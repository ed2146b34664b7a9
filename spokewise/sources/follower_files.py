"""Readers for user files (``id,name[,nickname]``) and edge files (``src dst``).

Fields are not trimmed or unquoted, and extra fields are ignored. A line is valid if its ids are 64-bit
decimal integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    isnotnull,
    lit,
    raise_error,
    split,
    when,
)

from spokewise.functions.text import empty_to_null, parse_id
from spokewise.sources.lines import read_lines

# Placeholder for users who have a profile but no nickname.
DEFAULT_NICKNAME = "NOT DEFINED"


def fill_missing_nickname(nickname: Column) -> Column:
    """Replace a null or empty nickname with ``DEFAULT_NICKNAME``."""
    return coalesce(empty_to_null(nickname), lit(DEFAULT_NICKNAME))


def _add_valid_flag(parsed: DataFrame, is_valid: Column, strict: bool) -> DataFrame:
    if strict:
        error_message = format_string("bad id in %s: '%s'", "file_name", "line")
        is_valid = when(is_valid, True).otherwise(raise_error(error_message))
    return parsed.withColumn("valid", is_valid)


def parse_user_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``id``, ``name``, ``nickname`` and ``valid``. With ``strict``, an invalid line fails the job."""
    fields = split("line", ",", 4)
    parsed = lines.withColumns(
        {
            "id": parse_id(get(fields, 0)),
            "name": empty_to_null(get(fields, 1)),
            "nickname": fill_missing_nickname(get(fields, 2)),
        }
    )
    return _add_valid_flag(parsed, isnotnull("id"), strict)


def parse_edge_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``src``, ``dst``, a ``weight`` of 1 and ``valid``. With ``strict``, an invalid line fails the job."""
    fields = split("line", " ", 3)
    parsed = lines.withColumns(
        {
            "src": parse_id(get(fields, 0)),
            "dst": parse_id(get(fields, 1)),
            "weight": lit(1),
        }
    )
    return _add_valid_flag(parsed, isnotnull("src") & isnotnull("dst"), strict)


def read_vertex_list(
    spark: SparkSession, path: str, *, strict: bool = False
) -> DataFrame:
    """Read ``id``, ``name`` and ``nickname`` from each valid line of the user files under ``path``."""
    parsed = parse_user_lines(read_lines(spark, path), strict=strict)
    return parsed.where("valid").select("id", "name", "nickname")


def read_edge_list(
    spark: SparkSession, path: str, *, strict: bool = False
) -> DataFrame:
    """Return ``src``, ``dst`` and ``weight`` for each valid line of the edge files under ``path``."""
    parsed = parse_edge_lines(read_lines(spark, path), strict=strict)
    return parsed.where("valid").select("src", "dst", "weight")
