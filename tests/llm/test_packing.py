"""Tests for sequence packing: tokenizer parity, plan size against lower bounds, and lossless round trips."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from spokewise.llm import queries
from spokewise.llm.configurations import (
    plan_sequences,
    price_knapsack,
    round_solution,
    solve_lp_relaxation,
)
from spokewise.llm.packing import assemble_sequences, tokenize_and_split, pack
from spokewise.llm.tokens import load_encoder, resolve_tokenizer_path
from tests.llm.samples import documents, prose, text, with_extra_columns
from tests.support import collect_by_key, rows, table

# Synthetic edge cases for splitting text before a space.
EDGE_CASE_FRAGMENTS = [
    *" \n\u00a0\u3000\x1c'aé.😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "12",
    "<|endoftext|>",
]
edge_case_texts = strategies.lists(strategies.sampled_from(EDGE_CASE_FRAGMENTS)).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda content: [
        *tokenizer.encode(content or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(spark, request):
    return load_encoder(
        spark, resolve_tokenizer_path(request.param)
    ), Tokenizer.from_file(resolve_tokenizer_path(request.param))


def validate_and_count_sequences(plan, histogram):
    """Assert that the plan packs exactly the pieces in the histogram and return its sequence count."""
    packed_counts = np.zeros_like(histogram)
    for configuration, n_sequences in plan:
        assert n_sequences > 0 and 0 < sum(
            length * copies for length, copies in configuration
        ) < len(histogram)
        for length, copies in configuration:
            packed_counts[length] += copies * n_sequences
    assert (packed_counts == histogram).all()
    return sum(n_sequences for _, n_sequences in plan)


def assert_gapless(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    assert list(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(strategies.lists(edge_case_texts | strategies.text(), min_size=1))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encode, tokenizer = encoders
    ids, bounds = encode([content.encode() for content in texts])
    expected = [
        tokenizer.encode(content, add_special_tokens=False).ids for content in texts
    ]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@given(strategies.lists(strategies.integers(0, 20), min_size=1, max_size=6))
def test_knapsack_pricing_finds_max_weight_configuration(weights):
    capacity, weights = len(weights), np.array([0.0, *weights])
    candidates = combinations_with_replacement(range(capacity + 1), capacity)
    best, _ = price_knapsack(weights)
    assert best[capacity] == max(
        weights[list(lengths)].sum()
        for lengths in candidates
        if sum(lengths) <= capacity
    )


@settings(deadline=None)
@given(
    strategies.lists(
        strategies.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=30
    )
)
def test_plan_covers_histogram_exactly(counts):
    histogram = np.array([0, *counts])
    validate_and_count_sequences(plan_sequences(histogram), histogram)


def test_lp_plan_uses_fewer_sequences_than_greedy_packing():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = [6000, 6000, 6000, 12_000]
    assert solve_lp_relaxation(histogram).total() <= 1.05 * 9000
    assert (
        validate_and_count_sequences(plan_sequences(histogram), histogram)
        <= 1.05 * 9000
    )
    assert (
        validate_and_count_sequences(round_solution(Counter(), histogram), histogram)
        == 11_000
    )


def test_packing_round_trips_edge_case_documents(spark, tokenize, either_size):
    records = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, text(prose(1, 30_000))),
    ]
    records += [
        (6, "twice"),
        (6, "twice"),
        *((doc_id, text(prose(doc_id, doc_id % 17))) for doc_id in range(10, 90)),
    ]
    docs_df = with_extra_columns(documents(spark, records), "length", "ids")
    packed_df = pack(
        tokenize_and_split(docs_df, resolve_tokenizer_path(), capacity=64), capacity=64
    )
    assert_gapless(packed_df, 64)
    sequences = collect_by_key(
        assemble_sequences(packed_df).select("sequence_id", "ids")
    )
    pieces = rows(
        packed_df.select("doc_id", "piece", "start", "sequence_id", "offset", "length")
    )
    actual = [
        (*piece, *np.frombuffer(sequences[seq_id], "<u4")[offset:][:length])
        for *piece, seq_id, offset, length in pieces
    ]
    expected = []
    for doc_id, ids in ((doc_id, tokenize(content)) for doc_id, content in records):
        ends = sorted(range(len(ids), 0, -64))
        expected += [
            (doc_id, n, max(end - 64, 0), *ids[max(end - 64, 0) : end])
            for n, end in enumerate(ends)
        ]
    assert Counter(actual) == Counter(expected)


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = with_extra_columns(
        table(spark, [(3,), (3,), (4,)], "length int"),
        "rank",
        "copies",
        "offset",
        "row_id",
    )
    packed_df = pack(pieces_df, capacity=10)
    assert (
        packed_df.columns == [*pieces_df.columns, "sequence_id"]
        and assert_gapless(packed_df, 10) == 1
    )
    assert rows(packed_df.select("rank", "row_id").distinct()) == [("rank", "row_id")]
    with pytest.raises(ValueError, match="3 pieces"):
        pack(table(spark, [(0,), (None,), (11,), (5,)], "length int"), capacity=10)


def test_empty_input_returns_no_sequences(spark):
    assert (
        rows(
            assemble_sequences(
                pack(tokenize_and_split(documents(spark, []), resolve_tokenizer_path()))
            )
        )
        == []
    )


def test_query_packs_within_one_sequence_of_lower_bound(spark, data_dir, tokenize):
    input_dir = str(data_dir / "sf0.01")
    texts = collect_by_key(
        spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    )
    ids = {
        doc_id: np.array(tokenize(content), "<u4") for doc_id, content in texts.items()
    }
    packed_df = queries.packed_pieces(spark, input_dir)
    n_tokens = sum(map(len, ids.values()))
    assert assert_gapless(packed_df, 2048) <= math.ceil(n_tokens / 2048) + 1
    pieces = rows(packed_df.select("doc_id", "start", "length", "ids_crc32"))
    assert sum(length for _, _, length, _ in pieces) == n_tokens
    assert all(
        zlib.crc32(ids[doc_id][start : start + length]) == crc
        for doc_id, start, length, crc in pieces
    )
