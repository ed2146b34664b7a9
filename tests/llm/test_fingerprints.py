"""Test closed syncmers against a reference implementation and verify their properties as alignment anchors."""

from functools import reduce

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from spokewise.llm.fingerprints import (
    format_fingerprint,
    closed_syncmers,
    fingerprint_documents,
    likeness,
    shared_regions,
)
from tests.llm.samples import (
    documents,
    get_physical_plan,
    prose,
    uses_python_workers,
    split_words,
    text,
    with_extra_columns,
)
from tests.support import collect_by_key, rows, table


def syncmer_positions(tokens, k, s):
    unsigned_hashes = (
        reduce(
            lambda seed, token: xxh64_intdigest(token.encode(), seed),
            tokens[start : start + s],
            42,
        )
        for start in range(len(tokens) - s + 1)
    )
    smer_hashes = [value - (value >> 63 << 64) for value in unsigned_hashes]
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(tokens) - k + 1)
    )
    return [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ] or [0]


def compare_fingerprints(spark, pairs, compare_fn):
    df = table(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "number int, a string, b string",
    )
    return list(
        collect_by_key(
            df.select("number", compare_fn(closed_syncmers("a"), closed_syncmers("b")))
        ).values()
    )


@pytest.mark.parametrize(("k", "s"), [(8, 2), (5, 1), (4, 3)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    texts = [
        None,
        "",
        "one",
        text(["la"] * 30),
        *(text(prose(size, size)) for size in (7, 8, 9, 300, 100_000)),
    ]
    fingerprints = fingerprint_documents(documents(spark, enumerate(texts)), k=k, s=s)
    expected = {
        doc_id: syncmer_positions(split_words(content), k, s)
        for doc_id, content in enumerate(texts)
    }
    assert collect_by_key(fingerprints.select("doc_id", "anchors.position")) == expected


def test_supports_character_level_tokens(spark):
    content = "".join(prose(1, 40)) + "😀\n文字"
    fingerprints = fingerprint_documents(
        documents(spark, [(1, content)]), k=12, s=4, token="(?s)."
    )
    assert rows(fingerprints.select("anchors.position")) == [
        (syncmer_positions(content, 12, 4),)
    ]


def test_finds_passages_of_guaranteed_length_at_correct_offset(spark):
    pairs = [
        (text(prose(n, 13), prose(n + 100, 20)), text(prose(n + 200, n), prose(n, 13)))
        for n in range(60)
    ]
    for offset, (region,) in enumerate(
        compare_fingerprints(spark, pairs, shared_regions)
    ):
        assert region["other_start"] - region["start"] == offset and region["end"] <= 13


def test_reordered_passages_produce_separate_regions(spark):
    first, second = prose(1, 100), prose(2, 60)
    regions, unrelated = compare_fingerprints(
        spark, [(text(first, second), text(second, first)), ("a", "b")], shared_regions
    )
    assert [region["other_start"] - region["start"] for region in regions] == [60, -100]
    assert regions[0]["end"] - regions[0]["start"] >= 90 and unrelated == []


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (prose(seed, 1000) for seed in range(3))
    pairs = [
        (text(a), "\n".join(a)),
        (text(a), text(b)),
        (None, ""),
        ("x y", "x z"),
        (text(a, b), text(a, c)),
    ]
    assert compare_fingerprints(spark, pairs, likeness) == [
        1,
        0,
        1,
        0,
        pytest.approx(1 / 3, abs=0.03),
    ]


def test_handles_edge_cases_without_python_workers_or_shuffles(spark):
    docs = with_extra_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (2, ""), (None, None)]), "anchors"
    )
    fingerprints = fingerprint_documents(docs).select(
        "doc_id", format_fingerprint(col("anchors"))
    )
    (_, first), (_, duplicate), (_, empty), (missing_id, null) = rows(fingerprints)
    assert first == duplicate != empty == null and missing_id is None
    assert not uses_python_workers(
        fingerprints
    ) and "Exchange" not in get_physical_plan(fingerprints)
    assert rows(fingerprint_documents(docs.limit(0))) == []
