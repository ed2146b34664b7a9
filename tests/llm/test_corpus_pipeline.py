"""End-to-end tests that each corpus pipeline stage's results are applied by the next stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spokewise.llm.corpus import SCHEMAS
from tests.llm.samples import prose, text, with_extra_columns
from tests.support import arrow_table, simulate_executor_loss, rows, table

SHARED = prose(0, 60)
TEXTS = [
    (1, text(prose(1, 40), SHARED)),
    (2, text(SHARED, prose(2, 100))),
    (3, "\n".join([*prose(1, 40), *SHARED])),
    (4, text(SHARED)),
    (5, "too short"),
    (6, None),
    (7, ""),
    (8, text(prose(8, 100))),
    (8, text(prose(8, 100))),
    (None, text(prose(9, 20_000))),
]
CORPUS = [
    (doc_id, content, None, "web" if doc_id else None, len(content or ""))
    for doc_id, content in TEXTS
]


def test_each_stage_processes_rows_retained_by_previous_stage(spark, tmp_path):
    docs = with_extra_columns(
        table(spark, CORPUS, SCHEMAS["documents"]), "length", "kept", "target"
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        result = stage_fn(spark, docs, str(tmp_path))
        simulate_executor_loss(spark)
        result.write.parquet(str(tmp_path / name))
        docs = results[name] = spark.read.parquet(str(tmp_path / name))
    ids = {
        name: [doc_id for (doc_id,) in rows(result.select("doc_id"))]
        for name, result in results.items()
    }

    assert ids["quality_rules"] == [1, 2, 3, 4, 8, 8, None]
    assert ids["simhash_near_dedup"] == [1, 2, 4, 8, None]
    assert ids["substring_dedup"] == [1, 2, 8, None]
    deduped = text(prose(2, 100))
    assert (
        rows(results["source_mixing"].where("doc_id = 2").select("text", "n_chars"))
        == [(deduped, len(deduped))] * 2
    )
    assert Counter(ids["source_mixing"]) == {1: 2, 2: 2, 8: 2, None: 1}
    assert [
        doc_id for (doc_id,) in rows(docs.where("piece = 0").select("doc_id"))
    ] == ids["source_mixing"]


@pytest.mark.parametrize(
    ("records", "kept"), [(CORPUS[:-1], [1, 2, 8]), ([], [])], ids=["odd", "empty"]
)
def test_run_packs_retained_documents(spark, tmp_path, records, kept):
    pq.write_table(
        arrow_table(records, SCHEMAS["documents"]), tmp_path / "documents.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert [doc_id for (doc_id,) in rows(packed.select("doc_id").distinct())] == kept
