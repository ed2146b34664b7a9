"""NumPy kernels for substring deduplication: compact windows, interval joins and match verification.

A token is a word shingle. A passage is a fixed number of consecutive tokens, identified by its start position.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Number of passages whose tokens are materialized at a time.
_PASSAGES_PER_BATCH = 4096
# Number of tokens joined against their matches in another sequence at a time.
_TOKENS_PER_BATCH = 256


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in place, so that every output bit depends on all input bits."""
    for _ in range(2):
        values *= np.uint64(_HASH_MULTIPLIER)
        values ^= values >> 32
    return values


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in the UTF-8 texts, and the offsets of each text in the hash array.

    ASCII letters are lowercased. Nearly every word fits in two 64-bit integers, which are read directly from the bytes.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    hashes = _mix_bits(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    over_8 = np.flatnonzero(lengths > 8)
    hashes[over_8] = _mix_bits(hashes[over_8] ^ uint64_view[ends[over_8] - 8])
    over_16 = over_8[lengths[over_8] > 16]
    hashes[over_16] = [
        xxh3_64_intdigest(joined[start:end])
        for start, end in zip(starts[over_16], ends[over_16])
    ]
    return hashes, starts.searchsorted(
        list(accumulate((len(text) + 1 for text in texts), initial=0))
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of every n-gram of ``length`` hashes, computed recursively from its halves."""
    if length == 1:
        return hashes
    half = length // 2
    half_hashes = hash_ngrams(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_MULTIPLIER, half, 2**64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * np.uint64(_HASH_MULTIPLIER) + hashes[length - 1 :]
        if length % 2
        else combined
    )


def permute_hashes(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Apply the permutation selected by ``seed`` to each token hash."""
    return tokens * np.uint64(xxh3_64_intdigest(b"permutation", seed) | 1)


def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each hash with the low bit set, because 0 is the sentinel for no token."""
    return (hashes >> 32).astype(np.uint32) | 1


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of every sliding window of ``width`` values."""
    covered = 1
    while step := min(covered, width - covered):
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_minimizer_positions(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of tokens that are the minimum of at least one window of ``width`` tokens."""
    if len(ranks) < width:
        return np.empty(0, np.int64)
    minima = np.pad(sliding_extreme(np.minimum, ranks, width), width - 1)
    return np.flatnonzero(ranks == sliding_extreme(np.maximum, minima, width))


def _merge_sorted(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sorted arrays. A stable sort detects the two runs and only has to interleave them."""
    return np.sort(np.concatenate([left, right]), kind="stable")


def build_compact_windows(
    ranks: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> np.ndarray:
    """Group passages of ``width`` tokens by minimum token, returning three rows: center, first start and last start.

    ``ranks`` must be positive, and the sorted ranges ``lefts`` to ``rights`` delimit its texts. The root of
    a range's Cartesian tree is its minimum token, which is the min-hash of every passage containing it; the
    ranges on either side are its children. All trees are built together, level by level, until the ranges
    are too short for a passage. This gives about two windows per ``width`` tokens. The root search only
    scans minimizers, since no other token can be a root.

    A node splits at all occurrences of its token at once, so repetitive text cannot deepen the tree.
    Occurrences with no room for a passage between them are merged into one window, centered on the first.
    """
    indices = _find_minimizer_positions(ranks, width)
    ranks = np.append(ranks[indices], np.uint32(1))
    windows = [np.empty((3, 0), np.int64)]
    while (has_passage := rights - lefts >= width).any():
        lefts = lefts[has_passage]
        rights = rights[has_passage]
        bounds = indices.searchsorted(np.column_stack([lefts, rights]).ravel())
        minima = np.minimum.reduceat(ranks, bounds)[:-1]
        minima[1::2] = 0
        roots = indices[
            bounds[0]
            + np.flatnonzero(
                ranks[bounds[0] : bounds[-1]] == np.repeat(minima, np.diff(bounds))
            )
        ]
        node = np.searchsorted(lefts, roots, "right") - 1
        is_boundary = (np.diff(node) > 0) | (np.diff(roots) > width)
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        first_starts = np.maximum(lefts[node[is_first]], roots[is_first] - width + 1)
        last_starts = np.minimum(roots[is_last], rights[node[is_last]] - width)
        windows.append(np.stack([roots[is_first], first_starts, last_starts]))
        lefts = _merge_sorted(lefts, roots + 1)
        rights = _merge_sorted(roots, rights)
    return np.hstack(windows)


def overlap_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the closed intervals that cover each position below ``size``."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1)
        - np.bincount(ends + 1, minlength=size + 1)
    )[:size]


def around(positions: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that covers ``[p - before, p + after]`` for each ``p`` in ``positions``."""
    return (
        overlap_counts(
            np.maximum(positions - before, 0),
            np.minimum(positions + after, size - 1),
            size,
        )
        > 0
    )


def covered_by_single_group(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_count: int
) -> np.ndarray:
    """Flag each position up to the largest end that is covered by ``min_count`` closed intervals of one group."""
    size = int(ends.max()) + 1
    offsets = np.sort(groups).searchsorted(groups) * size
    overlap_starts = np.sort(starts + offsets)[min_count - 1 :]
    overlap_ends = np.sort(ends + offsets)[: len(overlap_starts)]
    is_nonempty = overlap_starts <= overlap_ends
    return (
        overlap_counts(
            overlap_starts[is_nonempty] % size, overlap_ends[is_nonempty] % size, size
        )
        > 0
    )


def find_overlapping_pairs(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return overlapping pairs of closed intervals per group, as two rows of indices. Group ids must be small."""
    offsets = groups.astype(np.int64) * (int(ends.max()) + 1)
    order = np.argsort(starts + offsets)
    indices = np.arange(len(order))
    pair_counts = (
        (starts + offsets)[order].searchsorted((ends + offsets)[order], "right")
        - indices
        - 1
    )
    left = np.repeat(indices, pair_counts)
    steps = (
        np.arange(len(left))
        - np.repeat(pair_counts.cumsum() - pair_counts, pair_counts)
        + 1
    )
    return order[np.stack([left, left + steps])]


def find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """Return the first and last position of every run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    (edges,) = (padded[1:] != padded[:-1]).nonzero()
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def merge_intervals(
    keys: Sequence[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent closed intervals with equal keys into ``(*keys, start, end)`` tuples."""
    if not len(starts):
        return []
    order = np.lexsort([starts, *keys])
    table = np.stack(keys)[:, order]
    starts = starts[order]
    ends = ends[order]
    offsets = np.cumsum(
        np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0))
    ) * (int(ends.max()) + 2)
    max_ends = np.maximum.accumulate(ends + offsets)
    bounds = np.flatnonzero(np.append(True, (starts + offsets)[1:] > max_ends[:-1] + 1))
    return list(
        zip(
            *table[:, bounds].tolist(),
            starts[bounds].tolist(),
            np.maximum.reduceat(ends, bounds).tolist(),
        )
    )


def count_positional_matches(
    tokens: np.ndarray, other: np.ndarray, width: int
) -> np.ndarray:
    """Count the positions with equal tokens in each pair of passages from two aligned token sequences."""
    prefix_sums = np.concatenate([[0], tokens == other]).cumsum()
    return prefix_sums[width:] - prefix_sums[:-width]


def compare_passages(
    tokens: np.ndarray, other: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard similarity of each pair of aligned passages, and the shared positions in ``tokens``.

    Tokens are matched one to one, first by position and then by value, so an inserted or deleted word
    only affects the shingles around it. Duplicate tokens can only lower the similarity.
    """
    (matches,), (mismatches,) = (tokens == other).nonzero(), (tokens != other).nonzero()
    if set(tokens[mismatches].tolist()).isdisjoint(other[mismatches].tolist()):
        shared = count_positional_matches(tokens, other, width)
        return shared / (2 * width - shared), matches
    _, indices, other_indices = np.intersect1d(
        tokens[mismatches], other[mismatches], return_indices=True
    )
    indices = np.append(matches, mismatches[indices])
    other_indices = np.append(matches, mismatches[other_indices])
    num_passages = len(tokens) - width + 1
    first_starts = np.maximum(np.maximum(indices, other_indices) - width + 1, 0)
    last_starts = np.minimum(np.minimum(indices, other_indices), num_passages - 1)
    in_same_passage = first_starts <= last_starts
    shared = overlap_counts(
        first_starts[in_same_passage], last_starts[in_same_passage], num_passages
    )
    return shared / (2 * width - shared), np.sort(indices[in_same_passage])


def find_candidate_shifts(
    tokens: np.ndarray, other: np.ndarray, width: int
) -> list[int]:
    """Return the shifts that align equal tokens of two sequences, ordered by descending match count.

    Duplicate passages in ``other`` are skipped, since they would only produce the same matches again.
    """
    _, distinct_starts = np.unique(
        hash_ngrams(other.view(np.uint64), width), return_index=True
    )
    (positions,) = around(distinct_starts, 0, width - 1, len(other)).nonzero()
    positions, votes = positions[other[positions].argsort()], np.zeros(
        len(tokens) + len(other) + 1, np.int64
    )
    lows, highs = (
        other[positions].searchsorted(tokens, side) for side in ("left", "right")
    )
    for start in range(0, len(tokens), _TOKENS_PER_BATCH):
        batch = np.arange(start, min(start + _TOKENS_PER_BATCH, len(tokens)))
        counts = highs[batch] - lows[batch]
        matches = positions[
            (highs[batch] - counts.cumsum()).repeat(counts) + np.arange(counts.sum())
        ]
        np.add.at(votes, matches - batch.repeat(counts) + len(tokens), 1)
    (candidates,) = votes.nonzero()
    # Break ties with the outermost shifts first, then shifts a passage apart, so a few cover a repetitive sequence.
    is_inner = (votes[candidates - 1] == votes[candidates]) & (
        votes[candidates + 1] == votes[candidates]
    )
    return (
        candidates[np.lexsort([candidates % width, is_inner, -votes[candidates]])]
        - len(tokens)
    ).tolist()


def filter_coverable_starts(
    in_source: np.ndarray, starts: np.ndarray, width: int, slack: int
) -> np.ndarray:
    """Return the ``starts`` whose passage could be fully removed given a source with only the flagged tokens.

    The source may be missing ``slack`` tokens of the passage. A removed span begins and ends with a shared token, so
    at each end of the passage the source must also contain one of the ``slack + 1`` tokens from that end outwards.
    """
    prefix_sums = np.concatenate(
        [np.zeros(slack + 1, bool), in_source, np.zeros(slack, bool)]
    ).cumsum()
    lo = starts + slack
    hi = starts + slack + width - 1
    has_ends = (prefix_sums[lo + 1] > prefix_sums[lo - slack]) & (
        prefix_sums[hi + slack + 1] > prefix_sums[hi]
    )
    return starts[has_ends & (prefix_sums[hi + 1] - prefix_sums[lo] >= width - slack)]


def filter_starts_containing_any(
    starts: np.ndarray, length: int, positions: np.ndarray
) -> np.ndarray:
    """Return the ``starts`` whose range ``[start, start + length)`` contains any of the sorted ``positions``."""
    return starts[
        positions.searchsorted(starts) < positions.searchsorted(starts + length)
    ]


def select_probe_tokens(
    frequencies: np.ndarray, starts: np.ndarray, width: int, slack: int
) -> np.ndarray:
    """Return positions of rare tokens, one of which a source must contain to fully cover a passage in ``starts``.

    ``frequencies`` counts the candidate sources of each token. A source is missing at most ``slack`` tokens of a
    passage, so it contains one of the ``slack + 1`` rarest (prefix filtering). A removed span also ends with a shared
    token, so a source missing the token at either end of the passage is similar to the next passage on that side too,
    for up to ``slack`` steps. Each passage uses the probe set with the lowest total frequency. This avoids probing a
    common line that is just too short to match, or the edge of a common passage that is already removed.
    """
    costs = np.pad(frequencies, slack)
    steps = np.arange(slack + 1)
    # Ties go to the position with the most trailing zero bits, so that overlapping passages select the same tokens.
    positions = np.arange(len(costs))
    probes = np.zeros(len(costs), bool)
    ranks = sliding_window_view(
        np.lexsort([-(positions & -positions), costs]).argsort(), width
    )
    for batch in np.split(
        starts + slack, range(_PASSAGES_PER_BATCH, len(starts), _PASSAGES_PER_BATCH)
    ):
        passages = batch[:, None, None] + np.stack([-steps, steps])
        neighbors = np.unique(passages)
        ends = passages + np.array([[0], [width - 1]])
        rarest = (
            neighbors[:, None] + ranks[neighbors].argpartition(slack)[:, : slack + 1]
        )
        indices = neighbors.searchsorted(passages)
        totals = np.zeros((len(batch), 2, slack + 2), np.int64)
        totals[..., 1:] = costs[ends].cumsum(axis=2)
        totals[..., :-1] += costs[rarest].sum(axis=1)[indices]
        side, shift = np.divmod(
            totals.reshape(len(batch), -1).argmin(axis=1), slack + 2
        )
        best = np.arange(len(batch)), side
        probes[ends[best][steps < shift[:, None]]] = probes[
            rarest[indices[best][steps == shift[:, None]]]
        ] = True
    return np.flatnonzero(probes & (costs > 0)) - slack
