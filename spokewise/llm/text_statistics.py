"""Per-document text statistics, computed in one scan with built-in functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from spokewise.llm.corpus import (
    WORD_PATTERN,
    count_matches,
    null_to_empty,
    with_columns_evaluated_once,
    words,
)

PHRASE_WORDS = 3

# Regex patterns for the character classes and line types that are counted.
_SYMBOL = r"[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"
_DIGIT = r"[0-9]"
_NON_LETTER = r"[^\p{L}\p{M}\x20\x09-\x0D]"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_FINISHED_LINE = r"""[.!?。"'”»)]\s*$"""

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_non_letters",
    "n_lines",
    "n_bullet_lines",
    "n_finished_lines",
)


def _sorted_phrases(tokens: Column) -> Column:
    """Return the ``hash`` and ``start`` of every word trigram, sorted so that duplicates are adjacent."""

    def build_phrase(word: Column, start: Column) -> Column:
        next_words = (get(tokens, start + offset) for offset in range(1, PHRASE_WORDS))
        return struct(xxhash64(word, *next_words).alias("hash"), start.alias("start"))

    num_phrases = greatest(size(tokens) - (PHRASE_WORDS - 1), lit(0))
    return sort_array(transform(F.slice(tokens, 1, num_phrases), build_phrase))


def _repeated_phrase_starts(phrases: Column) -> Column:
    """Return the start positions of phrases that occur more than once, in ascending order."""

    def is_duplicate(phrase: Column, index: Column) -> Column:
        return (phrase.hash == get(phrases, index - 1).hash) | (
            phrase.hash == get(phrases, index + 1).hash
        )

    return sort_array(F.filter(phrases, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the phrases at ``starts``, which must be in ascending order."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(PHRASE_WORDS)),
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)


def measure(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the ``MEASUREMENTS`` of each row's full ``text``. All counts are 0 for null text.

    ``word_chars`` counts the code points in words, and ``n_non_letters`` those that are not letters.
    Only lines containing a word are counted; ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once, including the first occurrence.
    """
    text = col("text")
    tokens = col("words")
    lines = col("lines")

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    df = docs.select(
        struct(*passthrough_cols).alias("carried"), null_to_empty("text").alias("text")
    )
    df = with_columns_evaluated_once(
        df,
        words=words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    df = with_columns_evaluated_once(df, phrases=_sorted_phrases(tokens))
    df = with_columns_evaluated_once(
        df, repeats=_repeated_phrase_starts(col("phrases"))
    )
    counts = with_columns_evaluated_once(
        df,
        n_words=size(tokens),
        word_chars=length(array_join(tokens, "")),
        n_symbols=count_matches(text, _SYMBOL),
        n_dup_lines=size(lines) - size(array_distinct(lines)),
        n_repeat_words=_count_covered_words(col("repeats")),
        n_distinct_words=size(array_distinct(tokens)),
        n_capitals=count_matches(text, _CAPITAL),
        n_digits=count_matches(text, _DIGIT),
        n_non_letters=count_matches(text, _NON_LETTER),
        n_lines=size(lines),
        n_bullet_lines=count_matching_lines(_BULLET_LINE),
        n_finished_lines=count_matching_lines(_FINISHED_LINE),
    )
    return counts.select(
        "carried.*", *(col(name).cast("long") for name in MEASUREMENTS)
    )
