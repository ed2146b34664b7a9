"""The corpus operators as commands. Each reads Parquet or WARC files and writes a folder that must not exist yet."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokewise.llm import (
    derivatives,
    fingerprints,
    html_extraction,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    url_filters,
    warc,
)
from spokewise.llm.tokens import resolve_tokenizer_path
from spokewise.plans.staging import stage_table

_POLICIES = {
    "base": quality_rules.BASE,
    "standard": quality_rules.STANDARD,
    "strict": quality_rules.STRICT,
}


def filter_urls(pages: DataFrame, allow: list[str], block: list[str]) -> DataFrame:
    """Keep the pages that match a glob to allow, or none to block."""
    verdicts = ((url_filters.ALLOW, allow), (url_filters.BLOCK, block))
    return url_filters.filter_pages(
        pages,
        [url_filters.UrlRule(name, name, tuple(globs)) for name, globs in verdicts],
    )


def extract_text(pages: DataFrame, labelled: str) -> DataFrame:
    """Extract the main text of pages, learning from a table of html and its main text."""
    return html_extraction.extract_main_text(
        pages, html_extraction.train(pages.sparkSession.read.parquet(labelled))
    )


def filter_quality(docs: DataFrame, policy: str) -> DataFrame:
    """Keep the documents that pass a policy of quality rules."""
    return quality_rules.filter_documents(docs, _POLICIES[policy])


def score_quality(docs: DataFrame, labels: str) -> DataFrame:
    """Score documents, learning from a table of doc_id and quality."""
    features = stage_table(quality_classifier.extract_document_features(docs)).frame
    known = docs.sparkSession.read.parquet(labels).select(
        "doc_id", col("quality").alias("label")
    )
    return quality_classifier.fit(features, known).score(features)


def fingerprint(docs: DataFrame) -> DataFrame:
    """Give every document its closed syncmers."""
    return fingerprints.fingerprint_documents(docs)


def drop_copies(docs: DataFrame, max_distance: int) -> DataFrame:
    """Keep one document of each group of close SimHashes."""
    return simhash.drop_near_duplicates(docs, max_distance=max_distance)


def cut_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Cut the passages that repeat an earlier document."""
    return substring_dedup.remove_repeated_passages(
        docs, substring_dedup.PassageSearch(min_words)
    )


def mix(
    docs: DataFrame, weights: str, budget_share: float, max_epochs: int
) -> DataFrame:
    """Mix documents to a table of source and weight."""
    table = docs.sparkSession.read.parquet(weights)
    return mixing.mix_sources(
        docs, table, budget_share=budget_share, max_epochs=max_epochs
    ).documents()


def pack(
    docs: DataFrame, tokenizer: str | None, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer or resolve_tokenizer_path(), capacity=capacity, end_id=end_id
    )
    return packing.assemble_sequences(packing.pack(pieces, capacity=capacity))


def derive(records: DataFrame) -> DataFrame:
    """Turn the responses in web archives into archives of metadata and plain text."""
    return derivatives.derive_records(records)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokewise.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(operator: Callable[..., DataFrame], **options: dict) -> None:
        own = commands.add_parser(
            operator.__name__.replace("_", "-"), help=operator.__doc__
        )
        own.set_defaults(operator=operator)
        own.add_argument("input")
        own.add_argument("output")
        for name, details in options.items():
            own.add_argument(f"--{name.replace('_', '-')}", **details)

    def number(default: float) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": "default: %(default)s",
        }

    table = {"required": True, "metavar": "PARQUET"}
    globs = {"action": "append", "default": [], "metavar": "GLOB"}
    command(derive)
    command(filter_urls, allow=globs, block=globs)
    command(extract_text, labelled=table)
    command(filter_quality, policy={"choices": list(_POLICIES), "default": "standard"})
    command(score_quality, labels=table)
    command(fingerprint)
    command(drop_copies, max_distance=number(2))
    command(cut_passages, min_words=number(50))
    command(mix, weights=table, budget_share=number(1.0), max_epochs=number(2))
    command(
        pack,
        tokenizer={"metavar": "JSON"},
        capacity=number(packing.CAPACITY),
        end_id=number(0),
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    options = vars(_build_parser().parse_args(arguments))
    operator, source, target = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    spark = SparkSession.builder.getOrCreate()
    if operator is derive:
        warc.write_warc(derive(warc.read_warc(spark, source)), target)
    else:
        operator(spark.read.parquet(source), **options).write.parquet(target)
