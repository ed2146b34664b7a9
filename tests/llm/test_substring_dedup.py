"""Tests for substring deduplication: compact windows against sliding minima, removed spans against brute force."""

import re
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, strategies

from spokewise.llm import queries, substring_dedup
from spokewise.llm.compact_windows import (
    build_compact_windows,
    compare_passages,
    hash_ngrams,
    covered_by_single_group,
    merge_intervals,
    find_overlapping_pairs,
    permute_hashes,
    truncate_hashes,
    select_probe_tokens,
    filter_coverable_starts,
    hash_words,
)
from spokewise.llm.source_screen import SourceTokenIndex
from spokewise.llm.substring_dedup import (
    PassageSearch,
    remove_repeated_passages,
    repeated_passages,
)
from tests.llm.samples import documents, prose, split_words, text, with_extra_columns
from tests.support import collect_by_key, rows, table


def find_duplicate_span_words(texts, length):
    """Return each document's word positions covered by a ``length``-word n-gram from an earlier document."""
    seen, duplicates = set(), {}
    for doc_id, content in sorted(texts.items()):
        words = content.encode().lower().split()
        ngrams = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        duplicates[doc_id] = {
            start + step
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for step in range(length)
        }
        seen.update(ngrams)
    return duplicates


def removed_words(result_df, texts):
    """Return each document's removed word positions, asserting that exactly the other words remain."""
    removed = {}
    for doc_id, (n_words, n_removed, passages, remaining_text) in collect_by_key(
        result_df
    ).items():
        words = list(re.finditer(r"[^ \t\n\v\f\r]+", texts[doc_id]))
        positions = {
            n
            for n, word in enumerate(words)
            if any(span["start"] <= word.start() < span["end"] for span in passages)
        }
        assert split_words(remaining_text) == [
            word[0] for n, word in enumerate(words) if n not in positions
        ]
        assert (n_words, n_removed) == (len(words), len(positions))
        removed[doc_id] = positions
    return removed


def hashes_match_value_equality(hashes, values):
    """Return whether any two hashes are equal if and only if their values are equal."""
    return (
        len(set(zip(hashes.tolist(), values, strict=True)))
        == len(set(hashes.tolist()))
        == len(set(values))
    )


_PIECES = strategies.sampled_from(
    ["a", "A", "b", "é", "\0", "aaaaaaa", "aaaaaaaa", " ", "\n", "\t", "\r", "\x0e"]
)


@given(
    strategies.lists(
        strategies.lists(_PIECES, max_size=60).map("".join).map(str.encode)
    )
)
def test_distinct_words_of_any_length_have_distinct_hashes(texts):
    hashes, bounds = hash_words(texts)
    assert np.diff(bounds).tolist() == [len(content.split()) for content in texts]
    assert hashes_match_value_equality(hashes, b" ".join(texts).lower().split())


@given(
    strategies.lists(strategies.sampled_from([b"tra", b"la"]), max_size=60),
    strategies.integers(1, 12),
)
def test_distinct_ngrams_have_distinct_hashes(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    assert hashes_match_value_equality(
        hash_ngrams(hash_words([b" ".join(words)])[0], length), ngrams
    )


@given(
    strategies.lists(strategies.lists(strategies.integers(1, 12)), min_size=1),
    strategies.integers(1, 6),
)
def test_compact_windows_assign_each_passage_its_minhash_once(texts, width):
    ranks = np.array(sum(texts, []), np.uint32)
    bounds = np.cumsum([0, *map(len, texts)])
    windows = build_compact_windows(ranks, bounds[:-1], bounds[1:], width)
    actual = sorted(
        (start, ranks[center])
        for center, first, last in windows.T
        for start in range(first, last + 1)
    )
    starts = [
        start
        for left, right in zip(bounds, bounds[1:])
        for start in range(left, right - width + 1)
    ]
    assert actual == [(start, ranks[start : start + width].min()) for start in starts]


@given(
    strategies.permutations(range(1, 16)),
    strategies.permutations(range(1, 16)),
    strategies.integers(1, 12),
)
def test_passage_similarity_matches_jaccard(tokens, source_tokens, width):
    token_sets = [
        (set(tokens[start : start + width]), set(source_tokens[start : start + width]))
        for start in range(13 - width)
    ]
    similarity, _ = compare_passages(
        np.array(tokens[:12]), np.array(source_tokens[:12]), width
    )
    assert similarity.tolist() == [len(a & b) / len(a | b) for a, b in token_sets]


def test_intervals_merge_only_within_same_key():
    keys, starts, ends = np.array(
        [[7, 7, 7, 7, 8], [0, 2, 10, 14, 3], [9, 4, 12, 15, 20]]
    )
    assert merge_intervals([keys], starts, ends) == [
        (7, 0, 12),
        (7, 14, 15),
        (8, 3, 20),
    ]


_INTERVALS = strategies.lists(
    strategies.tuples(
        strategies.integers(0, 2), strategies.integers(0, 20), strategies.integers(0, 8)
    ),
    min_size=1,
).map(
    lambda samples: np.array(
        [(group, start, start + extent) for group, start, extent in samples]
    ).T
)


@given(_INTERVALS, strategies.integers(1, 4))
def test_interval_coverage_is_counted_per_group(intervals, min_count):
    groups, starts, ends = intervals
    max_coverage = [
        np.bincount(groups[(starts <= pos) & (pos <= ends)]).max(initial=0)
        for pos in range(ends.max() + 1)
    ]
    assert covered_by_single_group(groups, starts, ends, min_count).tolist() == [
        count >= min_count for count in max_coverage
    ]


@given(_INTERVALS)
def test_overlapping_intervals_in_same_group_are_paired_once(intervals):
    groups, starts, ends = intervals
    same_group_pairs = [
        [a, b] for a, b in combinations(range(len(groups)), 2) if groups[a] == groups[b]
    ]
    actual = np.sort(find_overlapping_pairs(groups, starts, ends).T).tolist()
    assert sorted(actual) == [
        pair for pair in same_group_pairs if starts[pair].max() <= ends[pair].min()
    ]


def test_removes_duplicate_passages_that_meet_min_length(spark, either_size):
    shared = prose(0, 160)
    edited = [*shared[:55], "changed", *shared[56:108], "added", *shared[108:]]
    unique = {doc_id: prose(doc_id, 70) for doc_id in range(1, 9)}
    texts = {
        1: text(unique[1], shared),
        2: text(unique[2][:30], shared[20:70], unique[2][30:]),
        3: text(unique[3][:30], shared[90:139], unique[3][30:]),
        4: text(edited, unique[4]),
        5: "\n\t".join(shared).replace("a", "A"),
        6: text(unique[6], unique[6]),
        7: text(unique[7]),
    }
    actual = collect_by_key(
        repeated_passages(documents(spark, texts.items())).select(
            "doc_id", "text", "passages.source_id"
        )
    )
    expected = {doc_id: (content, []) for doc_id, content in texts.items()}
    assert actual == expected | {
        2: (text(unique[2]), [1]),
        4: (text(unique[4]), [1]),
        5: ("", [1]),
    }


def test_finds_duplicate_when_all_its_fragments_occur_in_earlier_documents(spark):
    shared = prose(0, 60)
    texts = {
        pos: text(prose(pos + 1, 60), shared[pos : pos + 20], prose(pos + 99, 60))
        for pos in range(41)
    }
    texts |= {50: text(prose(300, 9), shared), 51: text(shared, prose(301, 9))}
    removed = removed_words(repeated_passages(documents(spark, texts.items())), texts)
    assert {
        doc_id: positions for doc_id, positions in removed.items() if positions
    } == {51: set(range(60))}


def test_finds_near_duplicates_when_all_their_shingles_occur_in_earlier_documents(
    spark,
):
    texts = {}
    duplicate_ids = range(999, 40_000, 1000)
    for duplicate_id in duplicate_ids:
        shared = prose(duplicate_id, 60)
        for pos, doc_id in enumerate(range(duplicate_id - 100, duplicate_id - 47)):
            texts[doc_id] = text(
                prose(doc_id, 50), shared[pos : pos + 8], prose(doc_id - 200, 50)
            )
        texts |= {
            duplicate_id - 1: text(shared),
            duplicate_id: text(shared[:30], ["changed"], shared[31:]),
        }
    duplicates_df = repeated_passages(documents(spark, texts.items())).where(
        "removed_words > 0"
    )
    sources = collect_by_key(duplicates_df.select("doc_id", "passages.source_id"))
    assert all(
        doc_id in duplicate_ids and source_ids == [doc_id - 1]
        for doc_id, source_ids in sources.items()
    )
    assert len(sources) >= 0.95 * len(duplicate_ids)


def changed(words, *positions):
    """Return a copy of the passage with synthetic words substituted at the given positions."""
    return [
        f"changed{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def get_removed_passage_sources(spark, texts):
    """Map each document with removed passages to the source ids of those passages."""
    duplicates_df = repeated_passages(documents(spark, texts.items())).where(
        "removed_words > 0"
    )
    return collect_by_key(duplicates_df.select("doc_id", "passages.source_id"))


def test_earlier_less_similar_variant_does_not_mask_source(spark, either_size):
    less_similar, near_duplicates = {}, {}
    for base_id in range(0, 300, 3):
        words = prose(base_id, 50)
        less_similar[base_id] = text(words)
        near_duplicates |= {
            base_id + 1: text(changed(words, 15)),
            base_id + 2: text(changed(words, 15, 35)),
        }
    baseline = get_removed_passage_sources(spark, near_duplicates)
    actual = get_removed_passage_sources(spark, less_similar | near_duplicates)
    assert len(actual) >= len(baseline) >= 95
    assert baseline.items() <= actual.items()
    assert all(
        doc_id in near_duplicates and source_ids == [doc_id - 1]
        for doc_id, source_ids in actual.items()
    )


def test_finds_source_after_many_less_similar_variants(spark):
    words = prose(7, 50)
    less_similar = {
        doc_id: text(words[:1], [f"a{doc_id}"], words[2:48], [f"b{doc_id}"], words[49:])
        for doc_id in range(300)
    }
    near_duplicates = {500: text(words)} | {
        500 + pos: text(changed(words, pos)) for pos in range(6, 44, 2)
    }
    baseline = get_removed_passage_sources(spark, near_duplicates)
    actual = get_removed_passage_sources(spark, less_similar | near_duplicates)
    assert len(actual) >= len(baseline) >= 18
    assert baseline.items() <= actual.items()
    assert all(
        doc_id > 500 and source_ids == [500] for doc_id, source_ids in actual.items()
    )


def test_search_continues_when_first_candidate_shares_too_few_words(spark):
    partial_matches, near_duplicates = {}, {}
    for base_id in range(0, 120, 3):
        words = prose(base_id, 50)
        partial_matches[base_id] = text(changed(words, 49))
        near_duplicates |= {
            base_id + 1: text(changed(words, 25)),
            base_id + 2: text(words),
        }
    baseline = get_removed_passage_sources(spark, near_duplicates)
    actual = get_removed_passage_sources(spark, partial_matches | near_duplicates)
    assert len(actual) >= len(baseline) >= 38
    assert baseline.items() <= actual.items()


@pytest.fixture
def meetings(monkeypatch):
    """Record, per batch of fallback candidate sources, how often one is joined to a later document's probe."""
    pair_counts = []
    original_join_many = substring_dedup.join_many

    def join_many_spy(*args):
        joined_df = pairs_df = original_join_many(*args)
        if "askers" in joined_df.columns:
            pairs_df = joined_df.selectExpr(
                "explode(askers.id) AS id", "explode(sources.source_id) AS source_id"
            )
        pair_counts.append(pairs_df.where("source_id < id").count())
        return joined_df

    monkeypatch.setattr(substring_dedup, "join_many", join_many_spy)
    return pair_counts


def test_removes_single_word_runs_without_comparing_every_position(spark, meetings):
    # Synthetic runs of one word, so there is a single shingle. The earliest run is too short to be a source.
    word_runs = {
        doc_id: ["la"] * (60 + doc_id if doc_id else 20) for doc_id in range(40)
    }
    texts = {
        n: text(prose(n, 60), [f"a{n}"], run, [f"b{n}"], prose(n + 50, 60))
        for n, run in word_runs.items()
    }
    removed = collect_by_key(
        repeated_passages(documents(spark, texts.items())).select(
            "doc_id", "removed_words"
        )
    )
    assert removed == {
        doc_id: len(run) if doc_id > 1 else 0 for doc_id, run in word_runs.items()
    }
    assert sum(meetings) <= len(texts)


def test_near_duplicates_with_long_gaps_avoid_all_pairs_comparison(spark, meetings):
    # Synthetic near-duplicates: each has two consecutive unique words, which exceeds the mismatch limit by one shingle.
    words = prose(3, 130)
    gaps = {doc_id: 55 + doc_id % 20 for doc_id in range(300)}
    texts = {
        doc_id: text(words[:pos], [f"a{doc_id}", f"b{doc_id}"], words[pos + 2 :])
        for doc_id, pos in gaps.items()
    }
    required = find_duplicate_span_words(texts, 50)
    removed = removed_words(repeated_passages(documents(spark, texts.items())), texts)
    assert all(
        required[doc_id] <= removed[doc_id] and pos not in removed[doc_id]
        for doc_id, pos in gaps.items()
    )
    assert sum(meetings) <= 10 * len(texts)


@given(
    strategies.lists(
        strategies.tuples(strategies.integers(0, 3), strategies.integers(0, 9)),
        min_size=8,
    )
)
def test_every_matching_source_contains_a_probe_token(samples):
    config, (match_draws, other_counts) = (
        PassageSearch(min_words=8, shingle_words=1, similarity=0.5),
        np.array(samples).T,
    )
    tokens = np.arange(1, len(samples) + 1)
    in_source = match_draws > 0
    for _, _, start, end, _ in substring_dedup._find_matches(
        tokens, np.where(in_source, tokens, -tokens), config
    ):
        for passage_start in np.arange(start, end - config.min_words + 1)[:, None]:
            assert len(
                filter_coverable_starts(
                    in_source, passage_start, config.width, config.slack
                )
            )
            assert in_source[
                select_probe_tokens(
                    other_counts + in_source, passage_start, config.width, config.slack
                )
            ].any()


_TOKENS = strategies.lists(strategies.integers(1, 5), min_size=8, max_size=24).map(
    np.array
)


@given(_TOKENS, strategies.lists(_TOKENS, min_size=1, max_size=3))
def test_source_prefilter_has_no_false_negatives(tokens, sources):
    config = PassageSearch(min_words=8, shingle_words=1, similarity=0.5)
    token_index = SourceTokenIndex(
        np.concatenate(sources), np.cumsum([0, *map(len, sources)])
    )
    for i, source in enumerate(sources):
        passage_starts = set()
        for shift in range(config.width - len(tokens), len(source) - config.width + 1):
            first, stop = max(-shift, 0), min(len(tokens), len(source) - shift)
            matches = substring_dedup._find_matches(
                tokens[first:stop], source[first + shift : stop + shift], config
            )
            passage_starts |= {
                first + pos
                for _, _, start, end, _ in matches
                for pos in range(start, end - config.min_words + 1)
            }
        for passage_start in passage_starts:
            assert token_index.possible_sources(
                tokens, np.array([passage_start]), config.width, config.slack
            )[i]


def test_non_matching_candidates_are_pruned_before_pairing(spark, monkeypatch):
    # Each synthetic text has a unique pair of common passages, so no source spans the word between them.
    seed_pairs = enumerate(product(range(24), range(24, 48)))
    texts = {
        doc_id: text(prose(left, 60), [f"a{doc_id}"], prose(right, 60))
        for doc_id, (left, right) in seed_pairs
    }
    pair_counts = []
    original_stage_table = substring_dedup.stage_table

    def stage_table_spy(df):
        staged = original_stage_table(df)
        if {"offset", "source_offset"} <= set(df.columns):
            pair_counts.append(staged.rows)
        return staged

    monkeypatch.setattr(substring_dedup, "stage_table", stage_table_spy)
    assert removed_words(
        repeated_passages(documents(spark, texts.items())), texts
    ) == find_duplicate_span_words(texts, 50)
    assert len(pair_counts) > 1 and sum(pair_counts[1:]) <= len(texts)


def test_packed_windows_link_to_first_occurrence_of_signature(spark, either_size):
    config, shared = PassageSearch(), prose(0, 70)
    texts = {
        n: text(prose(n % 45 + 1, 60), shared if n > 3 else []).encode()
        for n in range(60)
    }
    first_occurrences, expected, n_windows = {}, [], 0
    for doc_id, content in texts.items():
        tokens = config.tokens(content)
        for hash_index in range(config.hashes):
            hashes = permute_hashes(tokens, hash_index)
            windows = build_compact_windows(
                truncate_hashes(hashes),
                np.array([0]),
                np.array([len(tokens)]),
                config.width,
            )
            for center, first, last in sorted(windows.T.tolist()):
                source_id, source_pos = first_occurrences.setdefault(
                    hashes[center], (doc_id, center)
                )
                if (source_id, source_pos) != (doc_id, center):
                    expected.append(
                        (doc_id, first, last, source_id, source_pos - center)
                    )
            n_windows += windows.shape[1]
    df = table(
        spark,
        [(n, 0, content) for n, content in texts.items()],
        "id long, version long, text binary",
    )
    links_df = substring_dedup._build_window_links(df.repartition(3), config)
    assert rows(links_df.select("id", "first", "last", "source_id", "shift")) == sorted(
        expected
    )
    assert (
        substring_dedup._build_packed_windows(df.repartition(3), config).count()
        < n_windows / 10
    )


def test_full_similarity_removes_only_exact_duplicates(spark):
    rng = Random(5)
    phrases = [prose(seed, rng.randint(2, 9)) for seed in range(12)] + [
        ["la"] * 9,
        ["tra", "la"] * 4,
    ]
    texts = {
        doc_id: text(*rng.choices(phrases, k=rng.randint(0, 14)))
        for doc_id in range(150)
    }
    config = PassageSearch(min_words=14, shingle_words=3, similarity=1.0)
    result_df = repeated_passages(
        documents(spark, texts.items()).repartition(3), config
    )
    assert removed_words(result_df, texts) == find_duplicate_span_words(texts, 14)


def test_handles_edge_case_rows_and_conflicting_columns(spark, either_size):
    long_text = text(prose(1, 40_000))
    passage = text(prose(2, 60))
    word_run = text(["la"] * 30_000)
    records = [
        (1, long_text),
        (1, long_text),
        (1, passage),
        (2, None),
        (3, ""),
        (4, "new " + long_text),
        (4, "new " + long_text),
        (5, word_run),
    ]
    records += [
        (None, passage + " end"),
        (6, word_run),
        (4, "short"),
        *((doc_id, passage) for doc_id in range(10, 40)),
    ]
    docs_df = documents(spark, records).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df = with_extra_columns(docs_df, "spans", "rest", "cut", "passages")
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_records = [
        *records[:5],
        (4, "new "),
        (4, "new "),
        (4, "short"),
        (5, word_run),
        (None, "end"),
    ]
    expected_df = documents(spark, expected_records).selectExpr("*", "length(text)")
    assert rows(deduped_df.select("doc_id", "text", "n_chars")) == rows(expected_df)


def test_empty_input_returns_no_passages(spark):
    assert rows(repeated_passages(documents(spark, []))) == []


def test_query_removes_all_exact_duplicates_and_preserves_unrelated_documents(
    spark, data_dir
):
    input_dir = str(data_dir / "sf0.01")
    texts = collect_by_key(
        spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    )
    removed = removed_words(queries.repeated_passages(spark, input_dir), texts)
    required = find_duplicate_span_words(texts, 50)
    partial_matches = find_duplicate_span_words(texts, 20)
    assert any(required.values())
    assert all(
        required[doc_id] <= removed[doc_id]
        and (partial_matches[doc_id] or not removed[doc_id])
        for doc_id in texts
    )
