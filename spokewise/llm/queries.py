"""Predefined queries over a corpus directory containing the ``documents``, ``pages`` and ``labels`` tables.

Each query takes ``(spark, sf_dir)`` and runs one operator over a full table with the default
parameters. Where a query can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from spokewise.llm import (
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    url_filters,
)
from spokewise.llm.corpus import WORD_PATTERN, read_corpus_table
from spokewise.llm.tokens import resolve_tokenizer_path
from spokewise.llm.url_filters import ALLOW, BLOCK
from spokewise.plans.staging import stage_table

# Default query parameters.
NEAR_DUPLICATE_PARAMS = {"shingle_words": 3, "max_distance": 2}
WEIGHT_CYCLE = (3, 1, 2)
MIX_PARAMS = {"budget_share": 1.5, "max_epochs": 2}
GOOD_SCORE_THRESHOLD = 0.7
SITES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document, removing passages of 50 or more words that appear in an earlier document."""
    return substring_dedup.repeated_passages(
        read_corpus_table(spark, sf_dir, "documents")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its connected component of near-duplicates."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), **NEAR_DUPLICATE_PARAMS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's raw URL as allowed or blocked by the longest matching site rule, defaulting to allowed."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return url_filters.classify_urls(
        pages, url_filters.build_site_rules(*SITES), as_written=True
    )


URL_VERDICTS_SQL = f"""
WITH sites(verdict, site, prefix) AS (VALUES {", ".join(map(repr, SITES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT site || prefix AS rule, verdict FROM sites
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    ORDER BY length(site || prefix) DESC LIMIT 1) AS best ON true
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_and_split(
        read_corpus_table(spark, sf_dir, "documents"), resolve_tokenizer_path()
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with a budget of 1.5 times the corpus size."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_PARAMS
    ).usage()


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and failure bitmask, and its results under the base and standard policies."""
    metrics = stage_table(
        quality_rules.compute_quality_metrics(
            read_corpus_table(spark, sf_dir, "documents")
        )
    ).frame
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (~quality_rules.BASE.keeps).alias("base_failed")
    return quality_rules.apply_policy(metrics).select(
        "doc_id", *metric_columns, base_failed, "kept", "failures"
    )


_FAILURE_BITS_SQL = " + ".join(
    f"if({quality_rules.RULES[name]}, {bit}, 0)"
    for name, bit in quality_rules.RULE_BITS.items()
)
QUALITY_VERDICTS_SQL = rf"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '{WORD_PATTERN}') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
phrases AS (
    SELECT row_id, place, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS phrase
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)),
repeated AS (SELECT row_id, place FROM phrases QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1),
covered AS (
    SELECT row_id, count(DISTINCT place) AS n_covered
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY row_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals, len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len(regexp_extract_all(body, '[^\pL\pM\s\v]')) AS n_non_letters, len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '[.!?。"''”»)][\s\v]*$')]) AS n_finished_lines
    FROM parts LEFT JOIN covered USING (row_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       (failures & {quality_rules.BASE.mask}) != 0 AS base_failed,
       (failures & {quality_rules.STANDARD.mask}) = 0 AS kept, failures
FROM (SELECT *, ({_FAILURE_BITS_SQL})::BIGINT AS failures FROM measured)
"""


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is good, training on the labels outside the holdout set."""
    features = stage_table(
        quality_classifier.extract_document_features(
            read_corpus_table(spark, sf_dir, "documents")
        )
    ).frame
    train_labels = (
        read_corpus_table(spark, sf_dir, "labels")
        .where(~_is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    scored = quality_classifier.fit(features, train_labels).score(features)
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "log_odds"
    )
