"""Tests for quality metrics against a pure-Python reference, and for the policies applied to those metrics."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from spokewise.llm import queries
from spokewise.llm.quality_rules import (
    BASE,
    RULE_BITS,
    STANDARD,
    STRICT,
    Policy,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    compare_policies,
    filter_documents,
)
from tests.llm.samples import (
    documents,
    get_physical_plan,
    prose,
    run_sql,
    uses_python_workers,
    split_words,
    text,
    with_extra_columns,
)
from tests.support import arrow_table, assert_same_result, collect_by_key, rows

CLEAN_TEXT = text(prose(1, 80)) + "."
# Synthetic low-quality documents, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": text(prose(2, 49)),
    "repeated_phrases": text(prose(3, 20) * 4),
    "repeated_lines": CLEAN_TEXT + "\nmenu\n".join(["", *prose(4, 9), ""]) + "menu\n",
    "many_symbols": text([f"#{word}" for word in prose(5, 60)]),
    "odd_word_length": text([word * 3 for word in prose(6, 60)]),
    "few_letters": text([f"{word[:2]}{i:04}" for i, word in enumerate(prose(7, 60))]),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "\n".join(f"- {word}" for word in prose(8, 60)),
}


def compute_expected_metrics(content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + step
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for step in range(3)
    }
    n_symbols = sum(map((content or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_brute_force(spark):
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n \n \nx\nx\r\nx ",
    ]
    texts += [
        "😀 é\u00a0b\x0bc\x1cd <#>",
        *LOW_QUALITY_TEXTS.values(),
        text(prose(9, 100_000), prose(9, 5_000)),
    ]
    metrics_df = compute_quality_metrics(documents(spark, enumerate(texts)))
    actual_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert collect_by_key(actual_df) == {
        doc_id: compute_expected_metrics(content)
        for doc_id, content in enumerate(texts)
    }


def test_low_quality_documents_fail_only_the_expected_rule(spark):
    docs_df = documents(
        spark, enumerate([CLEAN_TEXT, None, "", *LOW_QUALITY_TEXTS.values()])
    )
    actual = collect_by_key(
        apply_policy(compute_quality_metrics(docs_df)).select(
            "doc_id", "kept", "reasons"
        )
    )
    expected = [
        [],
        ["too_short"],
        ["too_short"],
        *([name] for name in LOW_QUALITY_TEXTS),
    ]
    assert list(actual.values()) == [(not reasons, reasons) for reasons in expected]


def test_ablations_and_policy_comparisons_need_only_stored_metrics(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT[:-1],
        CLEAN_TEXT.upper(),
        CLEAN_TEXT.upper(),
        "SHORT AND LOUD",
        "short and calm too",
    ]
    compute_quality_metrics(documents(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "ledger")
    )
    metrics_df = spark.read.parquet(str(tmp_path / "ledger"))
    ablations = collect_by_key(compute_rule_ablations(metrics_df))
    assert ablations.keys() == set(STANDARD.rules)
    assert ablations["shouting"] == (3, 163, 2, 160)
    assert ablations["too_short"] == (2, 7, 1, 4)
    assert ablations["many_symbols"] == (0, 0, 0, 0)
    assert collect_by_key(compare_policies(metrics_df, STANDARD, BASE, STRICT)) == {
        1: (4, 320, 2, 160, 0, 0),
        2: (2, 160, 0, 0, 0, 0),
        3: (1, 80, 0, 0, 1, 80),
    }


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns_without_python_udfs_or_shuffles(
    spark,
):
    docs_df = documents(
        spark,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None), (3, "")],
    )
    docs_df = with_extra_columns(docs_df, "failures", "n_words", "words", "carried")
    filtered_df = filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df) == rows(docs_df.where("length(text) > 0"))
    assert not uses_python_workers(filtered_df) and "Exchange" not in get_physical_plan(
        filtered_df
    )


def test_empty_input_returns_no_metrics(spark):
    metrics_df = compute_quality_metrics(documents(spark, []))
    assert (
        rows(apply_policy(metrics_df)) == rows(compute_rule_ablations(metrics_df)) == []
    )


def test_rule_bitmasks_are_stable_and_unknown_rules_raise():
    assert (RULE_BITS["too_short"], BASE.mask, STANDARD.mask, STRICT.mask) == (
        1,
        0b11,
        0xFF,
        0x7FF,
    )
    with pytest.raises(ValueError, match="unknown"):
        Policy(9, ("no_such_rule",))


def test_query_matches_reference_sql(spark, data_dir, tmp_path):
    texts = [
        None,
        "",
        " \t\n",
        "a a a a",
        "😀 É\u00a0b\x0bc\x1cd <#>",
        "•\x0ba!\x0b\r\n",
        CLEAN_TEXT,
        CLEAN_TEXT,
        *LOW_QUALITY_TEXTS.values(),
    ]
    edge_cases = [(i // 2 or None, content) for i, content in enumerate(texts)]
    pq.write_table(
        arrow_table(edge_cases, "doc_id long, text string"),
        tmp_path / "documents.parquet",
    )
    for input_dir in (tmp_path, data_dir / "sf0.01"):
        expected = run_sql(input_dir, "documents", queries.QUALITY_VERDICTS_SQL)
        assert_same_result(queries.quality_verdicts(spark, str(input_dir)), expected)


def test_query_agrees_with_quality_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    labeled_df = queries.quality_verdicts(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    results = rows(labeled_df.select("base_failed", "kept", "quality"))
    assert not any(base_failed and kept for base_failed, kept, _ in results)
    matches_label = [
        kept == bool(quality)
        for base_failed, kept, quality in results
        if not base_failed
    ]
    assert sum(matches_label) >= 0.98 * len(matches_label)
