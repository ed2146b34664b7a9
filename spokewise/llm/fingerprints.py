"""Document fingerprints from closed syncmers, with built-in functions only.

A k-mer is a run of ``k`` tokens. It is a closed syncmer if the least of the runs of ``s`` tokens inside it, by
hash, is its first or its last (Edgar, "Syncmers are more sensitive than minimizers", 2021). That depends on
the k-mer alone, so a passage has the same anchors in every context. About 2 in ``k - s + 1`` k-mers are
anchors, and texts that share ``2k - s - 1`` successive tokens are sure to share one.

A fingerprint is the array of a text's anchors, each a token ``position`` and a ``hash``. Everything here
works on one row at a time, in time close to linear in its text, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_union,
    concat,
    concat_ws,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spokewise.llm.corpus import WORD_PATTERN, words


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, however often the body and its lambdas use it."""
    return transform(array(value), body)[0]


def _ngram_starts(items: Column, length: int) -> Column:
    """The index of every run of ``length`` successive items."""
    runs = size(items) - length + 1
    return when(runs > 0, sequence(lit(0), runs - 1)).otherwise(
        array().cast("array<int>")
    )


def _anchor_struct(position: Column, value: Column) -> Column:
    return struct(position.alias("position"), value.alias("hash"))


def closed_syncmers(
    text: Column | str, *, k: int = 8, s: int = 2, token: str = WORD_PATTERN
) -> Column:
    """The fingerprint of a whole text, whose tokens are the matches of ``token``; ``(?s).`` gives characters.

    A tie for the least inner run counts if either edge takes part. A text too short to have an anchor
    gets one for all its tokens, so no fingerprint is empty. Null is the empty text.
    """
    if not 1 <= s < k:
        raise ValueError("need 1 <= s < k")
    last = k - s

    def at(items: Column, start: Column, steps: range | list[int]) -> list[Column]:
        return [items[start + step] if step else items[start] for step in steps]

    def select(inner: Column) -> Column:
        def is_closed(start: Column) -> Column:
            first, *middle, final = at(inner, start, range(last + 1))
            return least(first, final) <= array_min(array(*(middle or [final])))

        covering = [*range(0, last, s), last]
        chosen = F.filter(_ngram_starts(inner, last + 1), is_closed)
        return transform(
            chosen,
            lambda start: _anchor_struct(start, xxhash64(*at(inner, start, covering))),
        )

    def anchors(tokens: Column) -> Column:
        inner = transform(
            _ngram_starts(tokens, s),
            lambda start: xxhash64(*at(tokens, start, range(s))),
        )
        whole = array(_anchor_struct(lit(0), xxhash64(tokens)))
        return _let(
            _let(inner, select),
            lambda found: when(size(found) > 0, found).otherwise(whole),
        )

    return _let(words(text, token), anchors)


def fingerprint_documents(
    docs: DataFrame, *, k: int = 8, s: int = 2, token: str = WORD_PATTERN
) -> DataFrame:
    """One row per row of ``docs``: its ``doc_id`` and the ``anchors`` of its ``text``; see ``closed_syncmers``.

    Null and repeated ids pass through, other columns are ignored, and no rows give no rows.
    """
    return docs.select(
        "doc_id", closed_syncmers("text", k=k, s=s, token=token).alias("anchors")
    )


def format_fingerprint(anchors: Column | str) -> Column:
    """A fingerprint as ``position:hash`` pairs, with the hashes in hexadecimal."""
    return array_join(
        transform(anchors, lambda one: concat_ws(":", one.position, F.hex(one.hash))),
        " ",
    )


def matching_anchors(anchors: Column | str, others: Column | str) -> Column:
    """For each hash that two fingerprints share, its first ``position`` and its first ``other_position``."""

    def meet(merged: Column) -> Column:
        def changes_side(index: Column) -> Column:
            here, after = merged[index], merged[index + 1]
            return (here.place < 0) & (after.place >= 0) & (here.hash == after.hash)

        def positions(index: Column) -> Column:
            own = -1 - merged[index].place
            other = merged[index + 1].place
            return struct(own.alias("position"), other.alias("other_position"))

        return transform(F.filter(_ngram_starts(merged, 2), changes_side), positions)

    # With one side's positions mirrored, sorting puts the two first uses of a hash next to each other.
    mirrored = transform(
        anchors,
        lambda one: struct(one.hash.alias("hash"), (-1 - one.position).alias("place")),
    )
    upright = transform(
        others, lambda one: struct(one.hash.alias("hash"), one.position.alias("place"))
    )
    return _let(sort_array(concat(mirrored, upright)), meet)


def likeness(anchors: Column, others: Column) -> Column:
    """The share of two fingerprints' distinct anchors that match: 1 for equal texts, 0 for unrelated ones."""
    return size(matching_anchors(anchors, others)) / size(
        array_union(anchors.hash, others.hash)
    )


def shared_regions(anchors: Column | str, others: Column | str, k: int = 8) -> Column:
    """Where two texts agree: runs of successive matching anchors that keep the same offset.

    Each has its ``start`` and ``end`` in the first text's tokens, its ``other_start`` and its number of ``anchors``.
    """

    def regions(matches: Column) -> Column:
        def offset(index: Column) -> Column:
            return get(matches, index).other_position - get(matches, index).position

        def region(first: Column, beyond: Column) -> Column:
            return struct(
                matches[first].position.alias("start"),
                (matches[beyond - 1].position + k).alias("end"),
                matches[first].other_position.alias("other_start"),
                (beyond - first).alias("anchors"),
            )

        breaks = F.filter(
            sequence(lit(0), size(matches)),
            lambda at: ~offset(at).eqNullSafe(offset(at - 1)),
        )
        return _let(
            breaks,
            lambda at: transform(
                _ngram_starts(at, 2), lambda run: region(at[run], at[run + 1])
            ),
        )

    return _let(sort_array(matching_anchors(anchors, others)), regions)
