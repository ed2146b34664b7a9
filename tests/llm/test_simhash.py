"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from spokewise.llm import queries
from spokewise.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from tests.llm.samples import documents, prose, split_words, text, with_extra_columns
from tests.support import collect_by_key, rows, table

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(content):
    words = split_words((content or "").translate(_LOWER))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def compute_expected_groups(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    ("max_distance", "max_cell"), [(0, 16), (2, 24), (2, 10_000), (3, 100)]
)
def test_edges_produce_same_components_as_brute_force(spark, max_distance, max_cell):
    rng, fingerprints = Random(1), {0, 1 << 63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    cluster_base = rng.getrandbits(64)
    fingerprints |= {
        cluster_base ^ sum(1 << bit for bit in range(0, 64, 4) if rng.random() < 0.5)
        for _ in range(400)
    }
    signed_to_unsigned = {to_signed_int64(value): value for value in fingerprints}
    df = table(
        spark,
        [(value,) for value in [*signed_to_unsigned, 0, None]],
        "fingerprint long",
    )
    edges = rows(build_fingerprint_edges(df, max_distance, max_cell=max_cell))
    assert find_connected_components(
        signed_to_unsigned, edges
    ) == compute_expected_groups(signed_to_unsigned, max_distance)


def test_groups_match_brute_force_on_edge_case_documents(spark, either_size):
    long_doc = prose(1, 70_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É b",
        "é b",
        "a\tB  c",
        "a b c",
        "a\u00a0b c",
        "a b a b a b",
        "p q r s",
    ]
    texts += [text(long_doc), text(long_doc, ["more"]), text(prose(2, 500))]
    fingerprints = {
        doc_id: fingerprint(content) for doc_id, content in enumerate(texts)
    }
    expected = compute_expected_groups(fingerprints, 2)
    actual = collect_by_key(
        near_duplicate_groups(documents(spark, enumerate(texts))).drop("component_size")
    )
    assert actual == {
        doc_id: (to_signed_int64(value), expected[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert expected[13] == 12 and expected[2] == 0 and expected[6] == 6


def test_deduplication_keeps_one_row_per_group(spark, either_size):
    a, b, c, d = (text(prose(seed, 40)) for seed in range(4))
    records = [
        (5, a),
        (5, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs_df = documents(spark, records + [(doc_id, d) for doc_id in range(10, 40)])
    docs_df = with_extra_columns(docs_df, "fingerprint", "group", "rank")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.select("doc_id", "text")) == [
        *sorted([(5, a), (5, b)]),
        (7, None),
        (10, d),
        (None, c),
    ]
    groups = rows(
        near_duplicate_groups(docs_df)
        .where("doc_id IS NULL")
        .select("component_id", "component_size")
    )
    assert groups == [(5, 3), (None, 2), (None, 2)]


def test_empty_input_returns_no_groups(spark):
    assert (
        rows(near_duplicate_groups(documents(spark, [])))
        == rows(drop_near_duplicates(documents(spark, [])))
        == []
    )


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = collect_by_key(
        spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    )
    fingerprints = {doc_id: fingerprint(content) for doc_id, content in texts.items()}
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in compute_expected_groups(fingerprints, 2).items()
    }
    assert (
        collect_by_key(
            queries.near_duplicate_groups(spark, input_dir).drop("component_size")
        )
        == expected
    )
