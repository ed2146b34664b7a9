"""Vectorized prefilter that prunes sources whose matches cannot remove any more words from a token sequence."""

from __future__ import annotations

import numpy as np

from spokewise.llm.compact_windows import sliding_extreme, filter_coverable_starts

# Number of consecutive passages compared against all sources in each batch.
_PASSAGES_PER_BATCH = 256


class SourceTokenIndex:
    """Inverted index of each distinct token's first and last position per source, as delimited by ``bounds``."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        self.count = len(bounds) - 1
        order = tokens.argsort(kind="stable")
        tokens = tokens[order]
        sources = np.arange(self.count).repeat(np.diff(bounds))[order]
        positions = order - bounds[sources]
        is_boundary = (tokens[1:] != tokens[:-1]) | (sources[1:] != sources[:-1])
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        self._tokens = tokens[is_first]
        self._holders = sources[is_first]
        # The last entry is a sentinel for missing tokens, chosen so it never affects a maximum or minimum.
        self._firsts = np.append(positions[is_first], 0)
        self._lasts = np.append(positions[is_last], len(tokens))

    def _entries(self, query_tokens: np.ndarray) -> np.ndarray:
        """Return a token-by-source matrix of entry indexes, with -1 where the source lacks the token."""
        distinct, inverse = np.unique(query_tokens, return_inverse=True)
        starts, ends = (
            self._tokens.searchsorted(distinct, side) for side in ("left", "right")
        )
        counts = ends - starts
        entries = np.full((len(distinct), self.count), -1, np.int32)
        entry_indexes = (ends - counts.cumsum()).repeat(counts) + np.arange(
            counts.sum()
        )
        entries[
            np.arange(len(distinct)).repeat(counts), self._holders[entry_indexes]
        ] = entry_indexes
        return entries[inverse]

    def _may_cut(self, entries: np.ndarray, width: int, slack: int) -> np.ndarray:
        """Return a passage-by-source mask of candidates for removal.

        A candidate must lie in a run of potentially similar passages that reaches a shared token on both sides.
        """
        is_shared = entries >= 0
        prefix_sum = is_shared.cumsum(axis=0, dtype=np.int32)
        surplus = (
            prefix_sum[width - 1 :]
            - (prefix_sum - is_shared)[: len(prefix_sum) - width + 1]
            - (width - slack)
        )
        may_match, (borderline,) = surplus > 0, (surplus == 0).any(axis=0).nonzero()
        # When the overlap is exactly at the threshold, all shared tokens must fit within one source passage.
        max_first_pos = sliding_extreme(
            np.maximum, self._firsts[entries[:, borderline]], width
        )
        min_last_pos = sliding_extreme(
            np.minimum, self._lasts[entries[:, borderline]], width
        )
        may_match[:, borderline] |= (surplus[:, borderline] == 0) & (
            max_first_pos - min_last_pos < width
        )
        has_start = may_match & is_shared[: len(may_match)]
        has_end = may_match & is_shared[width - 1 :]
        for _ in range(slack):
            has_start[1:] |= has_start[:-1] & may_match[1:]
            has_end[:-1] |= has_end[1:] & may_match[:-1]
        return has_start & has_end

    def possible_sources(
        self, query_tokens: np.ndarray, starts: np.ndarray, width: int, slack: int
    ) -> np.ndarray:
        """Return a boolean mask of candidate sources for the passages at ``starts`` (sorted ascending).

        A source is excluded only if no alignment with it could remove any of those passages in full.
        """
        is_indexed = (
            self._tokens.take(self._tokens.searchsorted(query_tokens), mode="clip")
            == query_tokens
        )
        starts = filter_coverable_starts(is_indexed, starts, width, slack)
        is_candidate = np.zeros(self.count, bool)
        while len(starts):
            batch_starts, starts = np.split(
                starts, [starts.searchsorted(starts[0] + _PASSAGES_PER_BATCH)]
            )
            offset = max(batch_starts[0] - slack, 0)
            entries = self._entries(
                query_tokens[offset : batch_starts[-1] + width + slack]
            )
            is_candidate |= self._may_cut(entries, width, slack)[
                batch_starts - offset
            ].any(axis=0)
        return is_candidate
