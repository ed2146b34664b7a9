"""Test source mixing targets against hand-computed values, and output order against the definition of fair queueing."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spokewise.llm import queries
from spokewise.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.samples import uses_python_workers, with_extra_columns
from tests.support import collect_by_key, rows, table

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"
# Sources of 100, 1000, 300 and 600 words, in documents of 2 to 8 words.
CORPUS = [
    (doc_id, source, "w " * (2, 8, 4, 6)[doc_id % 4])
    for doc_id, source in enumerate(
        ["B"] * 20 + ["a"] * 200 + ["é"] * 60 + [None] * 120
    )
]


@pytest.fixture(scope="module")
def mixture(spark):
    docs = table(spark, CORPUS, DOCS)
    return mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)), budget_share=1.5)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = table(
        spark, [(1, name, "") for name in ("é", None, "a", "", "B", "a")], DOCS
    )
    assert collect_by_key(assign_cyclic_weights(docs, (3, 1, 2))) == {
        "": 3,
        "B": 1,
        "a": 2,
        "é": 3,
        None: 1,
    }


def test_redistributes_excess_budget_from_capped_sources(mixture):
    # Of 3000 words, B is allocated 1000, then é 933 and null 1400. All three are capped at twice their size.
    usage = mixture.usage()
    totals = collect_by_key(
        usage.groupBy("source").agg(
            F.max("source_size"), F.max("target"), F.sum("taken")
        )
    )
    assert totals == {
        "B": (100, 200, 200),
        "a": (1000, 1000, 1000),
        "é": (300, 600, 600),
        None: (600, 1200, 1200),
    }
    assert usage.count() == len(CORPUS) and not uses_python_workers(usage)


def test_mix_is_ordered_by_virtual_finish_time(mixture):
    targets = {"B": 200, "a": 1000, "é": 600, None: 1200}
    word_counts = Counter()
    sort_keys = []
    mixed = mixture.documents().collect()
    for doc in mixed:
        word_counts[doc.source] += len(doc.text.split())
        sort_keys.append(
            (
                word_counts[doc.source] / targets[doc.source],
                doc.source is None,
                doc.source,
            )
        )
    assert sort_keys == sorted(sort_keys)
    end_offsets = [
        end_offset for (end_offset,) in rows(mixture.schedule.select("through"))
    ]
    assert end_offsets == list(accumulate(len(doc.text.split()) for doc in mixed))
    doc_ids = [doc.doc_id for doc in mixed if doc.source == "B"]
    assert (
        sorted(doc_ids[:20])
        == sorted(doc_ids[20:])
        == list(range(20))
        != doc_ids[:20]
        != doc_ids[20:]
    )


def test_small_budget_is_allocated_by_weight_regardless_of_partitioning(
    spark, either_size
):
    docs = table(spark, CORPUS, DOCS)
    weights = table(spark, [("a", 3.0), (None, 1.0), ("B", 0.0)], WEIGHTS)
    usage = rows(mix_sources(docs, weights, budget_share=0.2).usage())
    assert usage == rows(
        mix_sources(docs.repartition(5), weights, budget_share=0.2).usage()
    )
    sampled = Counter()
    for *_, num_words, _, source in usage:
        sampled[source] += num_words
    assert 392 < sampled.total() <= 400
    assert (
        abs(sampled["a"] - 300) <= 8
        and abs(sampled[None] - 100) <= 8
        and sampled["B"] == sampled["é"] == 0
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    records = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "z"),
        (2, "a", None),
        (3, "b", ""),
        (4, "c", "w " * 200_000),
    ]
    docs = with_extra_columns(
        table(spark, records, DOCS), "size", "queue", "row_id", "through"
    )
    mixture = mix_sources(docs, assign_cyclic_weights(docs, (1,)), budget_share=5)
    mixed = mixture.documents()
    assert mixed.columns == docs.columns
    assert Counter(rows(mixed)) == Counter(2 * rows(docs.where("length(text) > 0")))
    expected = [
        (1, 2, 4),
        (1, 2, 4),
        (2, 0, 0),
        (3, 0, 0),
        (4, 200_000, 400_000),
        (None, 1, 2),
    ]
    assert rows(mixture.usage().select("doc_id", "size", "taken")) == expected


def test_empty_input_produces_empty_mix(spark):
    docs = table(spark, [], DOCS)
    mixture = mix_sources(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    assert rows(mixture.usage()) == rows(mixture.documents()) == []


def test_source_mix_query_meets_targets_within_tolerance(spark, data_dir):
    usage = queries.source_mix(spark, str(data_dir / "sf0.01"))
    sources = rows(
        usage.groupBy("source").agg(
            F.max("target"), F.sum("taken"), F.sum("size"), F.max("size")
        )
    )
    assert sum(row[1] for row in sources) == pytest.approx(
        1.5 * sum(row[3] for row in sources)
    )
    assert all(
        abs(sampled - target) <= max_size and sampled <= 2 * size
        for _, target, sampled, size, max_size in sources
    )
