"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet and read
back as the next stage's ``docs``. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from spokewise.llm import mixing, packing, quality_rules, simhash, substring_dedup
from spokewise.llm.corpus import read_corpus_table
from spokewise.llm.queries import MIX_PARAMS, NEAR_DUPLICATE_PARAMS, WEIGHT_CYCLE
from spokewise.llm.tokens import resolve_tokenizer_path
from spokewise.plans.staging import stage_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows by the default quality policy. Null and empty texts fail as too short; duplicates are kept."""
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates by SimHash, keeping the row with the smallest id per cluster (nulls last)."""
    return simhash.drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents and drop rows that lose every word. Null and empty texts are kept."""
    return substring_dedup.remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order rows by the source mixture. Null counts as a source; rows with no words are dropped."""
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_PARAMS
    ).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids, checksum and packed position. A null text yields only the EOS token."""
    return packing.pack(
        packing.tokenize_and_split(docs, resolve_tokenizer_path())
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus's ``documents``. Each result stays in shared storage until the next is written."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage_fn in STAGES:
        staged = stage_result(partial(stage_fn, spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = staged.frame, staged
    return docs
