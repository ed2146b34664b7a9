"""Best-fit packing: pack documents into as few training sequences as possible, splitting only oversized ones.

Spark tokenizes the documents and counts the resulting pieces by length. ``configurations`` plans the packing
from that histogram, whose size depends only on the capacity. Each piece's position is then computed from its
rank among pieces of the same length, so the packing is global although each task sees only its own partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spokewise.llm.configurations import plan_sequences
from spokewise.llm.corpus import null_to_empty, row_as_struct
from spokewise.llm.tasks import split_batch_by_bytes
from spokewise.llm.tokens import load_encoder
from spokewise.plans.joins import join_many
from spokewise.plans.ranking import running_total
from spokewise.plans.settings import settings
from spokewise.plans.staging import stage_table

CAPACITY = 2048
# Approximate number of bytes of text a task tokenizes per batch.
_BYTES_PER_BATCH = 2**22


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, *, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    The first piece holds the remainder and the rest are full. Each output row has the ``doc_id``, the ``piece``
    index, the ``start`` and ``length`` of its tokens, and their ``ids`` as little-endian uint32 values. A null or
    empty text yields only ``end_id``. Rows are split independently, even with null or duplicate ids. Other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encode = load_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batch(doc_ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        token_ids, bounds = encode(texts)
        token_ids = np.insert(token_ids, bounds[1:], end_id).astype("<u4", copy=False)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_index = (
            np.arange(len(doc_index))
            - (np.cumsum(piece_counts) - piece_counts)[doc_index]
        )
        end = (
            doc_lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        offsets = (4 * np.append(0, np.cumsum(end - start))).astype(np.int32)
        token_bytes = pa.Array.from_buffers(
            pa.binary(),
            len(doc_index),
            [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)],
        )
        columns = [
            doc_ids.take(doc_index),
            piece_index.astype(np.int32),
            start,
            end - start,
            token_bytes,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch_by_bytes(batch, "text", _BYTES_PER_BATCH):
                yield tokenize_batch(sub_batch["doc_id"], sub_batch["text"].to_pylist())

    texts = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _plan_slots(spark: SparkSession, histogram: np.ndarray) -> DataFrame:
    """Map each piece length and rank range to a range of sequences that share a packing configuration."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for configuration, num_sequences in plan_sequences(histogram):
        offset = 0
        for length, copies in configuration:
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    num_sequences * copies,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += num_sequences * copies
            offset += length * copies
        first_sequence += num_sequences
    columns = [
        "length",
        "first_rank",
        "places",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns)
    )


def pack(pieces: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows by ``length``, assigning each a zero-based ``sequence_id`` and an ``offset`` in it, without gaps.

    No sequence exceeds ``capacity``; a null or out-of-range length raises ``ValueError``. Pieces of equal length,
    including duplicate rows, are assigned in pseudo-random order. The ranking is range-partitioned, so a
    frequent length does not cause skew. Other columns pass through, but existing ``sequence_id`` and ``offset``
    columns are overwritten. Empty input produces no sequences.
    """
    with_row_ids = pieces.select(
        monotonically_increasing_id().alias("row_id"),
        col("length").cast("long"),
        row_as_struct(),
    )
    # Half the bytes in the token ids are zero, which only a codec with entropy coding compresses well.
    with settings(pieces.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}):
        staged = stage_table(with_row_ids).frame
    slots = _plan_slots(pieces.sparkSession, _length_histogram(staged, capacity))
    ranked = running_total(
        staged.select("row_id", "length"),
        ["length"],
        [xxhash64("row_id")],
        lit(1),
        "rank",
    )
    assignments = (
        join_many(ranked, slots, ["length"])
        .where("rank >= first_rank AND rank < first_rank + places")
        .selectExpr(
            "row_id",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        staged.join(assignments, "row_id")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
