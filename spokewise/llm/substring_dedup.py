"""Remove passages that are exact or near duplicates of a passage in an earlier document.

The search follows Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale" (SIGMOD 2023).

1. For each of several hash functions, a Cartesian tree groups a text's passages into compact windows
   that share a min-hash, the window's signature.
2. Every window is linked to the first window in the corpus with the same signature. This takes one shuffle of
   packed windows and a salted join, so the link count is linear, not quadratic, in a passage's occurrences.
3. An interval join finds the passages covered by linked windows from enough hash functions.
4. A first occurrence may share only one phrase with a passage and mask its true source, which becomes more
   likely as the corpus grows. When a passage's links are spread over many documents, its windows are therefore
   paired, and each pair is linked to the first passage that has both signatures.
5. Each passage is verified against the passages that its links align it with.
6. Passages that are linked under every hash function but equal no aligned passage are grouped by content.
7. Passages that passed step 3 but still have words left are compared with the other excerpts containing their
   rarest shingles, in growing batches, until they are fully removed or no sources remain. Identical sources
   count once. After the first batch, pairs are prefiltered in blocks, without false negatives, before verification.

Step 6 guarantees that exact duplicates are found regardless of what else shares their words. A near duplicate at
the threshold collides with its source under enough hash functions about 99% of the time. That source then either
has the first occurrence of one of those windows, or has passed step 3 itself, making it a candidate in step 7.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spokewise.llm import compact_windows as windows
from spokewise.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    count_matches,
    identity,
    null_to_empty,
    row_as_struct,
)
from spokewise.llm.source_screen import SourceTokenIndex
from spokewise.llm.tasks import map_rows, split_batch_by_bytes, rowwise_udf
from spokewise.llm.window_links import (
    PACKED_WINDOWS_SCHEMA,
    WINDOW_DTYPE,
    link_packed_windows,
    pack_windows,
)
from spokewise.plans.joins import (
    prefilter_by_keys,
    hot_keys_from_counts,
    find_hot_keys,
    join_many,
    lookup_join,
    salted_join,
)
from spokewise.plans.settings import (
    partitions_for,
    releasing_shuffles,
    shuffle_partitions,
)
from spokewise.plans.staging import Staged, stage_result, stage_table

# Source tokens are joined to candidate documents in blocks of this size.
_BLOCK_TOKENS = 128
# Texts are batched to about this many bytes: enough to amortize array operations while still fitting in cache.
_BYTES_AT_ONCE = 2**21
# Typical length of a word plus its separator, used to estimate the number of windows.
_WORD_BYTES = 6
# Buckets are hash-partitioned, so each partition needs several to keep the load balanced.
_BUCKETS_PER_PARTITION = 4
# Number of sources per shingle in the first batch, and the growth factor for later batches.
_BATCH_GROWTH = 16
# Approximate number of tokens per block when prefiltering excerpt pairs.
_SCREENED_TOKENS = 2**16

_SOURCE = ("source_id", "source_version")
_ALIGNMENT = (*_SOURCE, "shift", "first", "last")
_EXCERPT = (*KEY_COLUMNS, "offset")
_SOURCE_EXCERPT = (*_SOURCE, "source_offset")
_PAIRS = "id long, version long, offset int, source_id long, source_version long, source_offset int"
_ALIGNMENTS = (
    "array<struct<source_id long, source_version long, shift int, first int, last int>>"
)
_CANDIDATES = f"""
    alignments {_ALIGNMENTS},
    linked array<struct<first int, last int>>,
    unanimous array<struct<first int, last int>>,
    pairs array<struct<signature long, center int, first int, last int>>
"""
_BLOCKS = "cut array<struct<block long, tokens binary>>"
_SPANS = "spans array<struct<start int, end int, source_id long, similarity double>>"
_VERIFIED = f"""
    {_SPANS},
    excerpts array<struct<
        offset int, tokens array<long>, waiting array<int>, uncut array<int>,
        open_starts array<int>, open_hashes array<long>>>
"""
_PROBES = "waiting array<int>, uncut array<int>, probes array<struct<signature long, uses long>>"
_PASSAGES = (
    "array<struct<start int, end int, n_words int, source_id long, similarity double>>"
)


@dataclass(frozen=True)
class PassageSearch:
    """Matching thresholds and MinHash settings for duplicate passage search.

    Two passages of ``min_words`` words are duplicates if the Jaccard similarity of their ``shingle_words``-word
    shingles is at least ``similarity``. They are compared if at least ``min_hashes`` of the ``hashes`` collide.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    min_hashes: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "need 1 <= shingle_words <= min_words and 1 <= min_hashes <= hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """Number of shingles in a passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Maximum number of a passage's shingles that may be missing from its source."""
        return max(
            missing
            for missing in range(self.width)
            if (self.width - missing) / (self.width + missing) >= self.similarity
        )

    @property
    def margin(self) -> int:
        """Number of passages needed on each side of a match to check that ``min_words`` words are shared."""
        return 2 * self.slack

    @property
    def bands(self) -> int:
        """Number of bands, chosen so that any ``min_hashes`` hash functions include two from the same band."""
        return max(self.min_hashes - 1, 1)

    def tokens(self, text: bytes) -> np.ndarray:
        """Return the shingle hashes of a text."""
        return windows.hash_ngrams(windows.hash_words([text])[0], self.shingle_words)


def _build_packed_windows(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Build and pack all windows: document key, ``signature``, ``center`` token, and ``first`` and ``last`` passage.

    A signature modulo the band count encodes its hash function's band, which avoids shuffling an extra column.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_windows = 2 * search.hashes * total_bytes // (_WORD_BYTES * search.width)
    num_buckets = _BUCKETS_PER_PARTITION * partitions_for(
        texts.sparkSession, estimated_windows
    )

    def build_chunk_windows(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        word_hashes, bounds = windows.hash_words(chunk["text"].to_pylist())
        doc_starts = bounds[:-1]
        doc_ends = bounds[1:] - search.shingle_words + 1
        tokens = windows.hash_ngrams(word_hashes, search.shingle_words)
        for hash_index in range(search.hashes):
            hashes = windows.permute_hashes(tokens, hash_index)
            positions = windows.build_compact_windows(
                windows.truncate_hashes(hashes), doc_starts, doc_ends, search.width
            )
            doc_indices = np.searchsorted(doc_starts, positions[0], "right") - 1
            min_values = hashes[positions[0]].view(np.int64)
            records = np.zeros(len(doc_indices), WINDOW_DTYPE)
            records["id"], records["version"] = (
                chunk[name].to_numpy()[doc_indices] for name in KEY_COLUMNS
            )
            records["signature"] = (
                min_values - min_values % search.bands + hash_index % search.bands
            )
            records["center"], records["first"], records["last"] = (
                positions - doc_starts[doc_indices]
            )
            yield records

    def build_partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in split_batch_by_bytes(batch, "text", _BYTES_AT_ONCE):
                yield from build_chunk_windows(chunk)

    return texts.mapInArrow(
        lambda batches: pack_windows(build_partition_windows(batches), num_buckets),
        PACKED_WINDOWS_SCHEMA,
    )


def _find_first_occurrences(occurrences: DataFrame) -> Staged:
    """Return each duplicated ``signature`` with the position of its first occurrence and its count, ``uses``."""
    position = struct(
        *(col(name).alias(f"source_{name}") for name in (*KEY_COLUMNS, "center"))
    )
    signature_stats = occurrences.groupBy("signature").agg(
        F.min(position).alias("holder"), count("*").alias("uses")
    )
    return stage_table(
        signature_stats.where(col("uses") > 1).select("signature", "holder.*", "uses")
    )


def _with_source_shift(joined: DataFrame) -> DataFrame:
    """Add ``shift``, the offset from each occurrence to its source, and drop self-matches."""
    with_shift = joined.withColumn("shift", col("source_center") - col("center"))
    return with_shift.where(
        "id != source_id OR version != source_version OR shift != 0"
    )


def _link_to_first_occurrences(occurrences: DataFrame, holders: Staged) -> DataFrame:
    """Join each later occurrence of a signature to the first one, adding its document key and the ``shift`` to it."""
    hot_keys = hot_keys_from_counts(holders.frame, ["signature"], col("uses"))
    return _with_source_shift(
        salted_join(
            occurrences, holders.frame.drop("uses"), ["signature"], hot=hot_keys
        )
    )


def _build_window_links(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Build all compact windows and link them to their sources, as in ``_link_to_first_occurrences``."""
    links = stage_table(link_packed_windows(_build_packed_windows(texts, search))).frame
    source_cols = [*_SOURCE, "source_center"]
    by_source = links.where("followers > 0").groupBy(
        "signature", struct(*source_cols).alias("holder")
    )
    source_counts = stage_table(by_source.agg(F.sum("followers").alias("uses")))
    hot_keys = (
        None
        if source_counts.is_small
        else hot_keys_from_counts(source_counts.frame, ["signature"], col("uses"))
    )
    joined = lookup_join(
        links,
        source_counts.select("signature", "holder"),
        ["signature"],
        "left",
        hot=hot_keys,
    )
    return _with_source_shift(
        joined.withColumns(
            {name: coalesce(name, f"holder.{name}") for name in source_cols}
        )
    )


def _pair_windows(
    links: dict[str, np.ndarray], passages: np.ndarray, num_bands: int
) -> list[tuple[int, ...]]:
    """Combine each pair of same-band windows that share one of the ``passages`` but link to different sources."""
    if not len(passages):
        return []
    pairs = windows.find_overlapping_pairs(
        links["signature"] % num_bands, links["first"], links["last"]
    )
    low = links["first"][pairs].max(axis=0)
    high = links["last"][pairs].min(axis=0)
    shares_passage = passages.searchsorted(low) < passages.searchsorted(high, "right")
    pairs = pairs[:, shares_passage & np.not_equal(*links["source_id"][pairs])]
    combiners = {
        "signature": np.add,
        "center": np.minimum,
        "first": np.minimum,
        "last": np.maximum,
    }
    return list(
        zip(
            *(
                combine(*links[name][pairs]).tolist()
                for name, combine in combiners.items()
            )
        )
    )


def _find_candidates(links: DataFrame, search: PassageSearch) -> DataFrame:
    """Find candidate passages with an interval join over each document's links.

    ``linked`` holds the passage ranges with enough links, and ``alignments`` those that map to one earlier document
    at a fixed shift. ``unanimous`` holds the ranges that are linked under every hash function. ``pairs`` holds
    the paired windows of passages that have enough links in total, but not to any single document.
    """
    fields = ("signature", "center", *_ALIGNMENT)

    def join_intervals(
        doc_id: pa.Scalar, doc_links: pa.ListScalar
    ) -> tuple[list, list, list, list]:
        columns = dict(
            zip(fields, (column.to_numpy() for column in doc_links.values.flatten()))
        )
        source_id, source_version, shift, first, last = (
            columns[name] for name in _ALIGNMENT
        )
        link_counts = windows.overlap_counts(first, last, last.max() + 1)
        candidate_starts = np.flatnonzero(link_counts >= search.min_hashes)
        if not len(candidate_starts):
            return [], [], [], []
        low = np.searchsorted(candidate_starts, first)
        high = np.searchsorted(candidate_starts, last, "right")
        is_eligible = (low < high) & (source_id < doc_id.as_py())
        keys = [source_id[is_eligible], source_version[is_eligible], shift[is_eligible]]
        alignments = windows.merge_intervals(
            keys,
            candidate_starts[low[is_eligible]],
            candidate_starts[high[is_eligible] - 1],
        )
        multi_source_starts = candidate_starts[
            ~windows.covered_by_single_group(source_id, first, last, search.min_hashes)[
                candidate_starts
            ]
        ]
        linked = windows.find_true_runs(link_counts >= search.min_hashes)
        fully_linked = windows.find_true_runs(link_counts == search.hashes)
        return (
            alignments,
            linked,
            fully_linked,
            _pair_windows(columns, multi_source_starts, search.bands),
        )

    # Collect a set so that duplicate rows count once. Its size is bounded by the length of one text.
    links_by_doc = links.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct(*fields)).alias("links")
    )
    eligible_docs = links_by_doc.where(F.size("links") >= search.min_hashes)
    joined = map_rows(
        eligible_docs, join_intervals, ["id", "links"], _CANDIDATES, KEY_COLUMNS
    )
    return joined.where(F.size("linked") > 0)


def _with_paired_window_alignments(
    candidates: DataFrame, pair_links: DataFrame
) -> DataFrame:
    """Extend each candidate's ``alignments`` with those derived from its paired-window links."""

    def merge_links(doc_links: pa.ListScalar) -> tuple[list]:
        *keys, first, last = (
            column.to_numpy() for column in doc_links.values.flatten()
        )
        return (windows.merge_intervals(keys, first, last),)

    links_to_earlier = pair_links.where("source_id < id")
    links_by_doc = links_to_earlier.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct(*_ALIGNMENT)).alias("links")
    )
    pair_alignments = map_rows(
        links_by_doc, merge_links, ["links"], f"hidden {_ALIGNMENTS}", KEY_COLUMNS
    )
    alignments = coalesce(concat("alignments", "hidden"), "alignments").alias(
        "alignments"
    )
    return candidates.join(pair_alignments, list(KEY_COLUMNS), "left").select(
        *KEY_COLUMNS, alignments, "linked", "unanimous"
    )


def _find_aligned_candidates(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the candidate documents with all their ``alignments`` and their ``linked`` and ``unanimous`` ranges."""
    candidates = stage_result(
        lambda: _find_candidates(_build_window_links(texts, search), search)
    ).frame
    pairs = candidates.select(*KEY_COLUMNS, inline("pairs"))
    return _with_paired_window_alignments(
        candidates, _link_to_first_occurrences(pairs, _find_first_occurrences(pairs))
    )


def _collect_source_blocks(
    texts: DataFrame, candidates: DataFrame, search: PassageSearch
) -> DataFrame:
    """Collect the source token ``blocks`` that each candidate's alignments overlap."""

    def extract_blocks(text: pa.Scalar, block_ids: pa.ListScalar) -> tuple[list]:
        tokens = windows.truncate_hashes(search.tokens(text.as_py()))
        return (
            [
                (n, tokens[n * _BLOCK_TOKENS : (n + 1) * _BLOCK_TOKENS].tobytes())
                for n in block_ids.as_py()
            ],
        )

    first_token = expr("greatest(first + shift, 0)")
    last_token = expr("last + shift") + search.width - 1
    block_range = F.sequence(
        floor(first_token / _BLOCK_TOKENS), floor(last_token / _BLOCK_TOKENS)
    )
    alignments = candidates.select(*KEY_COLUMNS, inline("alignments"))
    requests = alignments.select(
        *KEY_COLUMNS, *_SOURCE, explode(block_range).alias("block")
    ).distinct()
    requests_by_source = (
        requests.groupBy(*_SOURCE)
        .agg(collect_set("block"))
        .toDF(*KEY_COLUMNS, "wanted")
    )
    extracted = map_rows(
        texts.join(requests_by_source, list(KEY_COLUMNS)),
        extract_blocks,
        ["text", "wanted"],
        _BLOCKS,
        KEY_COLUMNS,
    )
    blocks = extracted.select(*KEY_COLUMNS, inline("cut")).toDF(
        *_SOURCE, "block", "tokens"
    )
    joined = salted_join(requests, blocks, [*_SOURCE, "block"])
    return joined.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct(*_SOURCE, "block", "tokens")).alias("blocks")
    )


def _get_aligned_tokens(
    blocks: dict[tuple, bytes], source_key: list[int], start: int, size: int
) -> np.ndarray:
    """Return ``size`` source tokens from ``start``, zero-padded where the range falls outside the text."""
    block_ids = range(start // _BLOCK_TOKENS, (start + size - 1) // _BLOCK_TOKENS + 1)
    padded = b"".join(
        blocks.get((*source_key, block_id), b"").ljust(4 * _BLOCK_TOKENS, b"\0")
        for block_id in block_ids
    )
    return np.frombuffer(padded, np.uint32)[start % _BLOCK_TOKENS :][:size]


def _find_matches(
    tokens: np.ndarray, other: np.ndarray, search: PassageSearch
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield matches in two aligned token arrays as (first passage, last passage, start word, end word, max similarity)."""
    similarity, shared_positions = windows.compare_passages(tokens, other, search.width)
    for low, high in windows.find_true_runs(similarity >= search.similarity):
        match_positions = shared_positions[
            np.searchsorted(shared_positions, low) : np.searchsorted(
                shared_positions, high + search.width
            )
        ]
        start = int(match_positions[0])
        end = int(match_positions[-1]) + search.shingle_words
        if end - start >= search.min_words:
            yield low, high, start, end, float(similarity[low : high + 1].max())


def _extract_excerpts(
    tokens: np.ndarray, masks: np.ndarray, search: PassageSearch
) -> Iterator[tuple]:
    """Yield the excerpts around unresolved passages, given the unresolved, fully linked, matched and removed-word masks.

    Each excerpt has its offset and tokens, the starts of passages that still need a source, the positions of its
    remaining words, and the document-relative starts and hashes of its unresolved, fully linked passages.
    """
    width = search.width
    slack = search.slack
    margin = search.margin
    for first, last in windows.find_true_runs(
        windows.around(
            np.flatnonzero(masks[0]), margin, margin, len(tokens) - width + 1
        )
    ):
        excerpt_tokens, (is_unresolved, is_fully_linked, is_matched, _) = (
            tokens[first : last + width],
            masks[:, first : last + 1],
        )
        (remaining_words,) = (~masks[-1, first : last + search.min_words]).nonzero()
        # Matches are trimmed to their shared words, so the fully removed passage may be offset from the targeted one.
        (unmatched,) = windows.around(
            np.flatnonzero(is_unresolved & ~is_matched),
            slack,
            slack,
            len(is_unresolved),
        ).nonzero()
        (fully_linked,) = (is_unresolved & is_fully_linked).nonzero()
        hashes = (
            windows.hash_ngrams(excerpt_tokens, width)[fully_linked]
            if len(fully_linked)
            else excerpt_tokens[:0]
        )
        position_arrays = (
            windows.filter_starts_containing_any(
                unmatched, search.min_words, remaining_words
            ),
            remaining_words,
            first + fully_linked,
        )
        yield first, excerpt_tokens.view(np.int64), *(
            positions.astype(np.int32) for positions in position_arrays
        ), hashes.view(np.int64)


def _structs_to_tuples(structs: pa.ListScalar) -> Iterable[tuple]:
    """Convert an Arrow list of structs to Python tuples, field by field. A null list yields nothing."""
    fields = structs.values.flatten() if structs.is_valid else []
    return zip(*(field.to_numpy(zero_copy_only=False).tolist() for field in fields))


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return each candidate's confirmed word ``spans`` and the ``excerpts`` around its unresolved passages.

    A linked passage is unresolved if none of its aligned source passages matches it exactly.
    """
    width = search.width

    def verify_document(text: pa.Scalar, *candidate_fields: pa.Scalar) -> tuple:
        alignments, linked, fully_linked, source_blocks = map(
            _structs_to_tuples, candidate_fields
        )
        tokens = search.tokens(text.as_py())
        blocks = {tuple(block_key): data for *block_key, data in source_blocks}
        spans = []
        masks = np.zeros((4, len(tokens) + search.shingle_words), bool)
        is_unresolved, is_fully_linked, is_matched, is_removed = masks
        exact_matches = []
        truncated_tokens = windows.truncate_hashes(tokens)
        for mask, ranges in ((is_unresolved, linked), (is_fully_linked, fully_linked)):
            for first, last in ranges:
                mask[first : last + 1] = True
        for *source_key, shift, first, last in alignments:
            query_tokens = truncated_tokens[first : last + width]
            source_tokens = _get_aligned_tokens(
                blocks, source_key, first + shift, len(query_tokens)
            )
            if len(
                exact_starts := first
                + np.flatnonzero(
                    windows.count_positional_matches(query_tokens, source_tokens, width)
                    == width
                )
            ):
                is_unresolved[exact_starts] = False
                exact_matches.append((source_key[0], exact_starts))
            for low, high, start, end, similarity in _find_matches(
                query_tokens, source_tokens, search
            ):
                is_matched[first + low : first + high + 1] = is_removed[
                    first + start : first + end
                ] = True
                spans.append((first + start, first + end, source_key[0], similarity))
        # A text may repeat a passage more often than its source does, leaving copies outside the aligned range.
        if exact_matches and len(
            starts := np.flatnonzero(is_unresolved & is_fully_linked)
        ):
            hashes = windows.hash_ngrams(tokens, width)
            for source_id, exact_starts in exact_matches:
                is_duplicate = np.isin(hashes[starts], hashes[exact_starts])
                for start in starts[is_duplicate].tolist():
                    is_removed[start : start + search.min_words] = True
                    spans.append((start, start + search.min_words, source_id, 1.0))
                starts = starts[~is_duplicate]
        return spans, list(_extract_excerpts(tokens, masks, search))

    unique_texts = texts.dropDuplicates(list(KEY_COLUMNS))
    joined = unique_texts.join(candidates, list(KEY_COLUMNS)).join(
        _collect_source_blocks(unique_texts, candidates, search),
        list(KEY_COLUMNS),
        "left",
    )
    return map_rows(
        joined,
        verify_document,
        ["text", "alignments", "linked", "unanimous", "blocks"],
        _VERIFIED,
        KEY_COLUMNS,
    )


def _find_exact_spans(excerpts: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the ``spans`` of each excerpt's fully linked passages that appear verbatim in an earlier document."""
    passages = arrays_zip(
        col("open_starts").alias("center"), col("open_hashes").alias("signature")
    )
    unresolved = excerpts.select(*_EXCERPT, inline(passages))
    exact_matches = _link_to_first_occurrences(
        unresolved, _find_first_occurrences(unresolved)
    ).where("source_id < id")
    span = expr(
        f"struct(center AS start, center + {search.min_words} AS end, source_id, 1D AS similarity)"
    )
    return exact_matches.groupBy(*_EXCERPT).agg(collect_list(span).alias("spans"))


def _build_shingle_index(excerpts: DataFrame) -> DataFrame:
    """Index deduplicated excerpts by shingle ``signature``, keeping the first of the ``copies`` and their ``last_id``."""
    first_occurrence = F.min(
        struct(*(col(name).alias(f"source_{name}") for name in _EXCERPT))
    ).alias("first")
    unique_excerpts = excerpts.groupBy("tokens").agg(
        first_occurrence, expr("max(id) AS last_id"), expr("count(*) AS copies")
    )
    shingle_sets = stage_table(
        unique_excerpts.select(
            "first.*", "last_id", "copies", array_distinct("tokens").alias("signature")
        )
    )
    return shingle_sets.frame.withColumn("signature", explode("signature"))


def _with_known_shingles(excerpts: DataFrame, shingle_index: DataFrame) -> DataFrame:
    """Keep excerpts whose ``waiting`` passages may have a source, adding the shingles ``known`` from earlier documents."""
    aggregates = (
        F.min("source_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        count("*").alias("uses"),
    )
    shingle_stats = shingle_index.groupBy("signature").agg(
        *aggregates, F.sum("copies").alias("copies")
    )
    shared_shingles = stage_table(
        shingle_stats.where("first_id < last_id").drop("last_id")
    )
    queries = excerpts.where(F.size("waiting") > 0)
    query_shingles = queries.select(
        *_EXCERPT, explode(array_distinct("tokens")).alias("signature")
    )
    hot_keys = hot_keys_from_counts(shared_shingles.frame, ["signature"], col("copies"))
    known_shingles = salted_join(
        query_shingles,
        shared_shingles.frame.drop("copies"),
        ["signature"],
        hot=hot_keys,
    ).where("first_id < id")
    known_by_excerpt = known_shingles.groupBy(*_EXCERPT).agg(
        collect_list(struct("signature", "uses")).alias("known")
    )
    return queries.select(*_EXCERPT, "tokens", "waiting", "uncut").join(
        known_by_excerpt, list(_EXCERPT)
    )


def _with_probes(
    asking: DataFrame, new_spans: DataFrame, num_checked: int, search: PassageSearch
) -> DataFrame:
    """Apply ``new_spans`` to each query excerpt's ``waiting`` passages and ``uncut`` words, and select its ``probes``.

    Probes are the shingles needed to find all possible sources, limited to those with more than ``num_checked`` sources.
    They are dropped once their passage is removed or cannot match, so common shingles are searched only as far as needed.
    """

    def select_probes(
        offset: pa.Scalar,
        known_shingles: pa.ListScalar,
        spans: pa.Scalar,
        *excerpt: pa.ListScalar,
    ) -> tuple:
        tokens, starts, remaining_words = (
            column.values.to_numpy() for column in excerpt
        )
        if spans.is_valid:
            start, end = (
                spans.values.field(name).to_numpy() - offset.as_py()
                for name in ("start", "end")
            )
            remaining_words = remaining_words[
                windows.overlap_counts(
                    start, end - 1, len(tokens) + search.shingle_words
                )[remaining_words]
                == 0
            ]
            starts = windows.filter_starts_containing_any(
                starts, search.min_words, remaining_words
            )
        signatures, counts = (
            column.to_numpy() for column in known_shingles.values.flatten()
        )
        order = signatures.argsort()
        shingle_indices = order.take(
            signatures[order].searchsorted(tokens), mode="clip"
        )
        frequencies = counts[shingle_indices] * (signatures[shingle_indices] == tokens)
        starts = windows.filter_coverable_starts(
            frequencies > 0, starts, search.width, search.slack
        )
        if not len(starts):
            return [], [], []
        probe_indices = windows.select_probe_tokens(
            frequencies, starts, search.width, search.slack
        )
        probe_indices = np.unique(
            shingle_indices[probe_indices[frequencies[probe_indices] > num_checked]]
        )
        return (
            starts,
            remaining_words,
            list(
                zip(signatures[probe_indices].tolist(), counts[probe_indices].tolist())
            ),
        )

    input_cols = ["offset", "known", "spans", "tokens", "waiting", "uncut"]
    with_spans = asking.join(new_spans, list(_EXCERPT), "left")
    return map_rows(
        with_spans, select_probes, input_cols, _PROBES, [*_EXCERPT, "tokens", "known"]
    ).where(F.size("probes") > 0)


def _find_new_matches(
    tokens: np.ndarray,
    starts: np.ndarray,
    remaining_words: np.ndarray,
    other: np.ndarray,
    search: PassageSearch,
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, end, similarity) for matches with ``other`` that remove more words from the passages at ``starts``."""
    width = search.width
    min_shared = search.width - search.slack
    shared_tokens = np.intersect1d(tokens, other)
    in_source, in_query = (
        shared_tokens.take(shared_tokens.searchsorted(sequence), mode="clip")
        == sequence
        for sequence in (tokens, other)
    )
    starts = windows.filter_coverable_starts(in_source, starts, width, search.slack)
    if (
        not len(starts)
        or windows.count_positional_matches(in_query, True, width).max() < min_shared
    ):
        return
    for shift in windows.find_candidate_shifts(tokens, other, width):
        first = max(-shift, 0)
        stop = min(len(tokens), len(other) - shift)
        if not len(starts) or starts.searchsorted(first) >= starts.searchsorted(
            stop - width, "right"
        ):
            continue
        query_tokens = tokens[first:stop]
        source_tokens = other[first + shift : stop + shift]
        # Each distinct token contributes at most one out-of-position match.
        if (
            np.count_nonzero(query_tokens == source_tokens) + len(shared_tokens)
            < min_shared
        ):
            continue
        for _, _, start, end, similarity in _find_matches(
            query_tokens, source_tokens, search
        ):
            is_outside_match = (remaining_words < first + start) | (
                remaining_words >= first + end
            )
            if not is_outside_match.all():
                remaining_words = remaining_words[is_outside_match]
                starts = windows.filter_starts_containing_any(
                    starts, search.min_words, remaining_words
                )
                yield first + start, first + end, similarity


def _collect_into_blocks(
    df: DataFrame, key: tuple[str, ...], name: str, *aggregates: Column
) -> Staged:
    """Collect the rows of each ``signature`` into the array column ``name``, in blocks of about ``_SCREENED_TOKENS`` tokens."""
    df = stage_table(df).frame
    block_counts = df.groupBy("signature").agg(
        ceil(F.sum(F.size("tokens")) / _SCREENED_TOKENS).alias("blocks")
    )
    with_block_counts = lookup_join(
        df, block_counts.where("blocks > 1"), ["signature"], "left"
    )
    block_id = pmod(xxhash64(*key), coalesce("blocks", lit(1))).alias(f"{name}_block")
    block_rows = collect_list(struct(*df.drop("signature").columns)).alias(name)
    return stage_table(
        with_block_counts.groupBy("signature", block_id).agg(block_rows, *aggregates)
    )


def _screen_candidate_pairs(
    asking: DataFrame, holders: DataFrame, search: PassageSearch
) -> DataFrame:
    """Pair each query excerpt with the probed sources that could match a remaining word. Both inputs need ``tokens``."""

    def screen_block_pair(
        queries: pa.StructArray, sources: pa.StructArray
    ) -> pa.RecordBatch:
        source_tokens = sources.field("tokens")
        source_ids = sources.field("source_id").to_numpy()
        index = SourceTokenIndex(
            source_tokens.flatten().to_numpy(),
            np.append(0, source_tokens.value_lengths().to_numpy().cumsum()),
        )
        pair_mask = queries.field("id").to_numpy()[:, None] > source_ids
        for source_mask, *excerpt in zip(
            pair_mask, queries.field("tokens"), queries.field("uncut")
        ):
            if source_mask.any():
                query_tokens, remaining_words = (
                    column.values.to_numpy() for column in excerpt
                )
                starts = windows.filter_starts_containing_any(
                    np.arange(len(query_tokens) - search.width + 1),
                    search.min_words,
                    remaining_words,
                )
                source_mask &= index.possible_sources(
                    query_tokens, starts, search.width, search.slack
                )
        sides = zip(
            (queries, sources), (_EXCERPT, _SOURCE_EXCERPT), pair_mask.nonzero()
        )
        return pa.record_batch(
            {
                name: side.field(name).take(indices)
                for side, key, indices in sides
                for name in key
            }
        )

    def screen_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, sources in zip(*batch.columns):
                if (
                    pairs := screen_block_pair(queries.values, sources.values)
                ).num_rows:
                    yield pairs

    probes = asking.select(
        *_EXCERPT, "tokens", "uncut", explode("probes.signature").alias("signature")
    )
    query_blocks = _collect_into_blocks(
        probes, _EXCERPT, "askers", F.max("id").alias("id")
    )
    source_blocks = _collect_into_blocks(
        holders, _SOURCE_EXCERPT, "sources", F.min("source_id").alias("source_id")
    )
    block_pairs = join_many(source_blocks.frame, query_blocks, ["signature"]).where(
        "source_id < id"
    )
    repartitioned = block_pairs.repartition(
        shuffle_partitions(block_pairs.sparkSession),
        "signature",
        "askers_block",
        "sources_block",
    )
    return repartitioned.select("askers", "sources").mapInArrow(
        screen_partition, _PAIRS
    )


def _verify_excerpts(
    asking: DataFrame,
    holders: DataFrame,
    excerpts: DataFrame,
    search: PassageSearch,
    screened: bool,
) -> DataFrame:
    """Verify query excerpts against a batch of probed sources, once per pair, and return the matching word ``spans``.

    If ``screened`` is true, pairs that cannot match are never materialized. This pays off unless there are few sources.
    """

    def verify_pair(
        offset: pa.Scalar, source_id: pa.Scalar, *arrays: pa.ListScalar
    ) -> tuple[list]:
        matches = _find_new_matches(
            *(column.values.to_numpy() for column in arrays), search
        )
        base_offset = offset.as_py()
        return (
            [
                (base_offset + start, base_offset + end, source_id.as_py(), similarity)
                for start, end, similarity in matches
            ],
        )

    probes = stage_table(
        asking.select(*_EXCERPT, explode("probes.signature").alias("signature"))
    )
    source_excerpts = excerpts.select(*_EXCERPT, "tokens").toDF(
        *_SOURCE_EXCERPT, "other"
    )
    if screened:
        probed_sources = lookup_join(
            holders, probes.frame.select("signature").distinct(), ["signature"], "semi"
        )
        sources_with_tokens = probed_sources.select("signature", *_SOURCE_EXCERPT).join(
            source_excerpts, list(_SOURCE_EXCERPT)
        )
        candidate_pairs = _screen_candidate_pairs(
            asking, sources_with_tokens.withColumnRenamed("other", "tokens"), search
        )
    else:
        candidate_pairs = join_many(holders, probes, ["signature"]).where(
            "source_id < id"
        )
    pairs = stage_table(candidate_pairs.select(*_EXCERPT, *_SOURCE_EXCERPT).distinct())
    joined = pairs.frame
    query_excerpts = asking.select(*_EXCERPT, "tokens", "waiting", "uncut")
    for side, join_key in (
        (query_excerpts, _EXCERPT),
        (source_excerpts, _SOURCE_EXCERPT),
    ):
        joined = salted_join(
            joined,
            prefilter_by_keys(side, pairs.select(*join_key)),
            join_key,
            hot=find_hot_keys(pairs.frame, join_key),
        )
    verified = map_rows(
        joined,
        verify_pair,
        ["offset", "source_id", "tokens", "waiting", "uncut", "other"],
        _SPANS,
        _EXCERPT,
    )
    return (
        verified.where(F.size("spans") > 0)
        .groupBy(*_EXCERPT)
        .agg(flatten(collect_set("spans")).alias("spans"))
    )


def _find_remaining_spans(
    excerpts: DataFrame, exact: DataFrame, search: PassageSearch
) -> DataFrame:
    """Search the remaining sources for ``spans`` not covered by first-occurrence matches or the ``exact`` spans."""
    shingle_index = _build_shingle_index(excerpts)
    queries = stage_result(
        lambda: _with_probes(
            _with_known_shingles(excerpts, shingle_index), exact, 0, search
        )
    )
    spans = exact.limit(0)
    if not queries.rows:
        return spans

    # Assign sources to batches by hash to avoid sorting all sources of a common shingle in one task.
    hash_fraction = shiftrightunsigned(xxhash64(*_SOURCE_EXCERPT), 32) / 2**32
    probes = stage_table(
        queries.frame.select(inline("probes")).select("signature", "uses").distinct()
    )
    ranked_sources = lookup_join(shingle_index, probes, ["signature"]).withColumn(
        "turn", floor(hash_fraction * col("uses"))
    )
    sources = stage_table(ranked_sources.drop("uses", "last_id")).frame
    num_checked = 0
    while queries.rows:
        start = num_checked
        num_checked = max(num_checked, 1) * _BATCH_GROWTH
        batch = sources.where(col("turn").between(start, num_checked - 1))
        new_spans = stage_result(
            partial(
                _verify_excerpts,
                queries.frame,
                batch,
                excerpts,
                search,
                screened=start > 0,
            )
        ).frame
        queries = stage_table(
            _with_probes(
                queries.frame.where(array_max("probes.uses") > num_checked),
                new_spans,
                num_checked,
                search,
            )
        )
        spans = spans.unionByName(new_spans)
    return spans


def _find_repeated_spans(docs: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the duplicate word ``spans`` of each document that has any. Spans may overlap."""
    texts = docs.select(*identity(), null_to_empty("text").cast("binary").alias("text"))
    with releasing_shuffles(docs.sparkSession):
        candidates = stage_result(lambda: _find_aligned_candidates(texts, search))
        verified = stage_table(_verify_candidates(texts, candidates.frame, search))
        candidates.discard()
        excerpts = verified.frame.select(*KEY_COLUMNS, inline("excerpts"))
        exact_spans = stage_result(partial(_find_exact_spans, excerpts, search))
        remaining_spans = stage_result(
            partial(_find_remaining_spans, excerpts, exact_spans.frame, search)
        )

        span_tables = verified, exact_spans, remaining_spans
        spans = reduce(
            DataFrame.unionByName,
            (table.frame.select(*KEY_COLUMNS, "spans") for table in span_tables),
        )
        sorted_spans = sort_array(flatten(collect_list("spans"))).alias("spans")
        spans_by_doc = stage_table(
            spans.where(F.size("spans") > 0).groupBy(*KEY_COLUMNS).agg(sorted_spans)
        )
    for table in span_tables:
        table.discard()
    return spans_by_doc.frame


def _remove_spans(
    text: str | None, spans: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    """Merge and remove sorted word spans, returning the remaining text (None without spans) and the removed passages."""
    if not spans:
        return None, []
    merged = [spans[0]]
    for span in spans[1:]:
        if span["start"] > merged[-1]["end"]:
            merged.append(span)
            continue
        for name, combine in (("end", max), ("source_id", min), ("similarity", max)):
            merged[-1][name] = combine(merged[-1][name], span[name])
    word_bounds = [word.span() for word in re.finditer(WORD_PATTERN, text)] + [
        (len(text), len(text))
    ]
    segments, passages, cursor = [], [], 0
    for start, end, *metadata in map(dict.values, merged):
        segments.append(text[cursor : word_bounds[start][0]])
        passages.append(
            (word_bounds[start][0], word_bounds[end - 1][1], end - start, *metadata)
        )
        cursor = word_bounds[end][0]
    return "".join(segments) + text[cursor:], passages


def _with_passages_removed(
    docs: DataFrame, search: PassageSearch, *passthrough_cols: Column
) -> DataFrame:
    """Return each ``row`` with ``passthrough_cols``, its removed ``passages`` and, if any, the remaining text as ``rest``."""
    rows = docs.select(*identity(), row_as_struct(), *passthrough_cols)
    with_spans = salted_join(
        rows, _find_repeated_spans(docs, search), KEY_COLUMNS, "left"
    )
    remove_spans_udf = rowwise_udf(_remove_spans, f"rest string, passages {_PASSAGES}")
    return with_spans.withColumn(
        "cut", remove_spans_udf(when(isnotnull("spans"), col("row.text")), "spans")
    ).select("*", "cut.*")


def repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``removed_words``, ``passages`` and the deduplicated ``text`` for each input row.

    A passage is removed if it duplicates one in a document with a smaller ``doc_id``, so first occurrences and
    repeats within a single document are kept. It is trimmed to the words actually shared and removed along with
    its trailing whitespace. Each entry in ``passages`` has its ``start`` and ``end`` in code points of the
    original text, its ``n_words``, the smallest ``source_id`` it matched and its highest ``similarity``.

    Texts are processed in full, ignoring ASCII case and whitespace differences. Null, empty and short texts
    are returned unchanged. Null ids sort last. Rows that share an id are never deduplicated against each
    other, and duplicate rows get identical results. Other columns are ignored. Empty input gives empty output.
    """
    deduplicated = _with_passages_removed(
        docs.select("doc_id", "text"), search, count_matches("text").alias("n_words")
    )
    removed_words = aggregate(
        "passages", lit(0).cast("long"), lambda acc, passage: acc + passage.n_words
    )
    remaining_text = coalesce("rest", "row.text").alias("text")
    return deduplicated.select(
        "row.doc_id",
        "n_words",
        removed_words.alias("removed_words"),
        "passages",
        remaining_text,
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove the ``repeated_passages`` from ``text`` and drop rows that lose all their words as a result.

    ``n_chars``, if present, is recomputed for modified rows. All other columns pass through, regardless of name.
    """
    remaining_text, row = col("rest"), col("row")
    updated_row = row.withField("text", remaining_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(remaining_text).cast(docs.schema["n_chars"].dataType)
        )
    deduplicated = _with_passages_removed(docs, search).where(
        remaining_text.isNull() | remaining_text.rlike(WORD_PATTERN)
    )
    return deduplicated.select(
        when(remaining_text.isNull(), row).otherwise(updated_row).alias("row")
    ).select("row.*")
