"""Parse and validate ride CSV files line by line, mapping thirteen fields to typed columns by position."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    inline,
    isnull,
    lit,
    regexp_substr,
    struct,
    substring_index,
    when,
)

from spokewise.functions.text import parse_coordinate, parse_time
from spokewise.plans.ranking import first_rows
from spokewise.sources.lines import read_lines
from spokewise.sources.tables import COORDINATE_COLUMNS, RIDE_COLUMNS, TIME_COLUMNS

RIDE_CSV_SCHEMA = ", ".join(f"{name} string" for name in RIDE_COLUMNS)
VALID_OUTCOMES = ("kept", "kept_without_station")

# CSV regex patterns: a quoted field up to its closing quote, a complete field, and the first twelve fields.
_UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!"))[^,]*+'
_TWELVE_FIELDS_PATTERN = rf"^(?:{_FIELD_PATTERN},){{12}}"


def _normalize_csv_record(line: Column) -> Column:
    """Return a line's first thirteen fields, closing any unterminated quote, or null if it has fewer.

    The CSV reader cannot distinguish a missing last field from an empty one, and misparses some truncated lines.
    """
    unquoted = when(
        substring_index(line, ",", 12) != line, substring_index(line, ",", 13)
    )
    complete = regexp_substr(line, lit(_TWELVE_FIELDS_PATTERN + _FIELD_PATTERN))
    repaired = when(line.rlike(_TWELVE_FIELDS_PATTERN), concat(line, lit('"')))
    return when(line.contains('"'), coalesce(complete, repaired)).otherwise(unquoted)


def _expand_struct(record: Column) -> Column:
    """Expand a struct into columns. The generator blocks predicate pushdown, so the struct is evaluated once."""
    return inline(array(record))


def _any_null(*columns: str) -> Column:
    return reduce(or_, map(isnull, columns))


def split_ride_lines(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into thirteen string columns and flag lines with too few fields as ``is_short``.

    Fields may be double-quoted, quotes are escaped by doubling, and an unclosed quote extends to the end
    of the line. Empty fields and all fields of a short line are null; extra fields are ignored.
    """
    records = lines.select(
        "*", _expand_struct(struct(_normalize_csv_record(col("line")).alias("record")))
    )
    fields = _expand_struct(from_csv("record", RIDE_CSV_SCHEMA, {"escape": '"'}))
    return records.select(*lines.columns, isnull("record").alias("is_short"), fields)


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding the typed ride columns and a validation ``outcome``.

    The outcome is the first match among ``short``, ``bad_time``, ``bad_coordinate``,
    ``no_rider_type``, ``kept_without_station`` and ``kept``. Header rows are rejected as ``bad_time``.
    """
    parsers = dict.fromkeys(TIME_COLUMNS, parse_time) | dict.fromkeys(
        COORDINATE_COLUMNS, parse_coordinate
    )
    typed_cols = [
        parsers[name](col(name)).alias(name) if name in parsers else name
        for name in RIDE_COLUMNS
    ]
    outcome = (
        when(col("is_short"), "short")
        .when(_any_null(*TIME_COLUMNS), "bad_time")
        .when(_any_null(*COORDINATE_COLUMNS), "bad_coordinate")
        .when(isnull("member_casual"), "no_rider_type")
        .when(_any_null("start_station_id", "end_station_id"), "kept_without_station")
        .otherwise("kept")
    )
    parsed = split_ride_lines(lines).select(
        *lines.columns, "is_short", _expand_struct(struct(*typed_cols))
    )
    return parsed.withColumn("outcome", outcome).drop("is_short")


def is_valid_ride() -> Column:
    """Return a predicate that matches parsed lines containing a valid ride."""
    return col("outcome").isin(*VALID_OUTCOMES)


def parse_valid_rides(lines: DataFrame) -> DataFrame:
    """Parse lines and return the valid rides, preserving any source metadata columns."""
    return parse_ride_lines(lines).where(is_valid_ride()).drop("line", "outcome")


def read_rides(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid rides from the CSV files under ``path``."""
    return parse_valid_rides(read_lines(spark, path)).select(*RIDE_COLUMNS)


def preview(rides: DataFrame, n: int = 10, place: str = "line_no") -> DataFrame:
    """Return the first ``n`` rides ordered by ``file_name`` and the ``place`` column, with their ``position``."""
    first_rides = first_rows(rides, ["file_name", place], n, "position")
    return first_rides.select("position", "file_name", place, *RIDE_COLUMNS)


def summarize_file_quality(lines: DataFrame) -> DataFrame:
    """Return the line count and first line number for each file and validation outcome."""
    return (
        parse_ride_lines(lines)
        .groupBy("file_name", "outcome")
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )
