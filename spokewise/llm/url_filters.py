"""Allow or block URLs using glob rules, all matched in one pass by a bit-parallel automaton.

Each glob uses one bit for its start state and one per byte it consumes. The bits of all globs are
packed into as many 64-bit words as needed. Each input byte is one Shift-And step over those words,
with wildcards represented as self-loops (Navarro and Raffinot, "Flexible Pattern Matching in Strings").
Matching costs O(URL length * number of words), and no rule can cause backtracking.

Globs match the entire ``canonical_url``: the lowercased host followed by the path. ``**`` matches any sequence,
``*`` any sequence without a slash and ``?`` one non-slash character. A backslash escapes the next character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    regexp_extract,
    struct,
    translate,
)

from spokewise.llm.corpus import null_to_empty, row_as_struct

ALLOW, BLOCK = "allow", "block"

# The automaton's masks are serialized with every task and take 64 bytes per state.
MAX_STATES = 2**20
# Number of 64-bit state words that a task processes per batch.
_WORDS_PER_BATCH = 2**16

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GLOB_TOKEN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_ESCAPE = re.compile(rb"%([0-9a-fA-F]{2})")
_PORT = re.compile(rb":\d*+\Z")

# UTF-8 byte classes.
_ALL_BYTES = list(range(256))
_NON_SLASH_BYTES = [byte for byte in _ALL_BYTES if byte != ord("/")]
_CONTINUATION_BYTES = list(range(0x80, 0xC0))
_CHARACTER_START_BYTES = [
    byte for byte in _NON_SLASH_BYTES if byte not in _CONTINUATION_BYTES
]


@dataclass(frozen=True)
class UrlRule:
    """A named rule that allows or blocks URLs matching any of its globs."""

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")


def build_site_rules(*sites: tuple[str, str, str]) -> list[UrlRule]:
    """Build rules from ``(verdict, host, path prefix)`` tuples, longest first. Each rule also covers subdomains."""
    rules = []
    for verdict, host, path in sites:
        if not path.startswith("/"):
            raise ValueError(f"the path of a rule starts with a slash, unlike {path!r}")
        escaped_prefix = re.sub(r"[*?\\]", r"\\\g<0>", host.lower() + path)
        rules.append(
            UrlRule(
                host + path, verdict, (f"{escaped_prefix}**", f"*.{escaped_prefix}**")
            )
        )
    return sorted(rules, key=lambda rule: -len(rule.name))


def _glob_states(glob: str) -> Iterator[tuple[list[int], list[int]]]:
    """For each state of a glob, yield the bytes that enter it from the previous state and its self-loop bytes."""
    entry_bytes, loop_bytes = [], []
    for token in _GLOB_TOKEN.findall(glob):
        if token in ("*", "**"):
            loop_bytes = loop_bytes + (
                _ALL_BYTES if token == "**" else _NON_SLASH_BYTES
            )
            continue
        transitions = (
            [(_CHARACTER_START_BYTES, _CONTINUATION_BYTES)]
            if token == "?"
            else [([byte], []) for byte in token[-1].encode()]
        )
        for transition in transitions:
            yield entry_bytes, loop_bytes
            entry_bytes, loop_bytes = transition
    yield entry_bytes, loop_bytes


class GlobAutomaton:
    """A Shift-And automaton compiled from a list of globs."""

    def __init__(self, globs: Sequence[str]) -> None:
        states_per_glob = [list(_glob_states(glob)) for glob in globs]
        offsets = np.cumsum([0, *map(len, states_per_glob)])
        if offsets[-1] > MAX_STATES:
            raise ValueError(
                f"the globs need {offsets[-1]} states, and at most {MAX_STATES} are allowed"
            )
        self._words = int(offsets[-1]) // 64 + 1
        self._last_states = offsets[1:] - 1
        self._initial, self._accepting = self._mask(offsets[:-1]), self._mask(
            self._last_states
        )
        self._enters, self._stays = np.zeros((2, 256, self._words), np.uint64)
        for state, (entry_bytes, loop_bytes) in enumerate(
            state for states in states_per_glob for state in states
        ):
            self._enters[entry_bytes, state // 64] |= np.uint64(1 << state % 64)
            self._stays[loop_bytes, state // 64] |= np.uint64(1 << state % 64)

    def _mask(self, states: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.isin(np.arange(64 * self._words), states), bitorder="little"
        ).view("<u8")

    def _final_states(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run the automaton over a batch of byte strings, stopping each once it ends or can no longer match."""
        final_states = np.zeros((len(starts), self._words), np.uint64)
        rows = np.arange(len(starts))
        pos = starts
        state = np.tile(self._initial, (len(starts), 1))
        while len(rows):
            is_active = (pos < ends) & state.any(axis=1)
            if not is_active.all():
                final_states[rows[~is_active]] = state[~is_active]
                rows = rows[is_active]
                pos = pos[is_active]
                ends = ends[is_active]
                state = state[is_active]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state = (shifted & self._enters[data[pos]]) | (
                state & self._stays[data[pos]]
            )
            pos = pos + 1
        return final_states

    def first_match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        match_indices = np.full(len(texts), -1)
        batch_size = max(_WORDS_PER_BATCH // self._words, 1)
        for start in range(0, len(texts), batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            accepted = (
                self._final_states(data, batch_offsets[:-1], batch_offsets[1:])
                & self._accepting
            )
            bits = np.unpackbits(
                accepted.astype("<u8").view(np.uint8), axis=1, bitorder="little"
            )
            first_glob = np.searchsorted(self._last_states, bits.argmax(axis=1))
            match_indices[start : start + batch_size] = np.where(
                accepted.any(axis=1), first_glob, -1
            )
        return match_indices


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return translate(
        regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1),
        _CAPITALS,
        _CAPITALS.lower(),
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def _unescape(escape: re.Match[bytes]) -> bytes:
    byte = bytes([int(escape[1], 16)])
    return escape[0].upper() if byte in b"/%" else byte


def canonical_url(host_and_path: bytes) -> bytes:
    """Normalize a host and path so that equivalent URLs cannot bypass a rule.

    User info, port and trailing dots are stripped from the host. Percent escapes are decoded, except for the slash
    and the percent sign. The segments ``.`` and ``..`` are resolved per RFC 3986, and an empty path becomes ``/``.
    """
    authority, _, path = host_and_path.partition(b"/")
    host = (
        _ESCAPE.sub(_unescape, _PORT.sub(b"", authority.rpartition(b"@")[2]))
        .lower()
        .rstrip(b".")
    )
    raw_segments = _ESCAPE.sub(_unescape, path).split(b"/")
    segments = []
    for segment in raw_segments:
        if segment == b"..":
            del segments[-1:]
        elif segment != b".":
            segments.append(segment)
    if raw_segments[-1] in (b".", b".."):
        segments.append(b"")
    return b"/".join([host, *segments])


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: str = ALLOW,
    key: Column | str = "page_id",
    as_written: bool = False,
) -> DataFrame:
    """Classify the ``url`` of each row in ``pages``, returning its ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    The first matching rule applies. If none matches, ``rule`` is null and the verdict is ``default``.
    Rules match against the ``canonical_url``, or against the returned host and path if ``as_written`` is set.
    URLs are never truncated; a null URL or one without ``://`` has an empty host and path. Null and duplicate
    keys are preserved, other columns are ignored, and no shuffle is needed.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    rule_names = [None, *(rule.name for rule in rules for _ in rule.globs)]
    verdicts = [default, *(rule.verdict for rule in rules for _ in rule.globs)]

    @arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        raw_urls = urls.cast(pa.large_binary()).to_pylist()
        match_indices = (
            automaton.first_match(
                raw_urls if as_written else list(map(canonical_url, raw_urls))
            )
            + 1
        )
        fields = [
            pa.array(values, pa.string()).take(match_indices)
            for values in (rule_names, verdicts)
        ]
        return pa.StructArray.from_arrays(fields, ["rule", "verdict"])

    url_parts = pages.select(
        struct(key).alias("key"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    return url_parts.withColumn("decision", match_rules(concat("host", "path"))).select(
        "key.*", "host", "path", "decision.*"
    )


def filter_pages(
    pages: DataFrame, rules: Sequence[UrlRule], *, default: str = ALLOW
) -> DataFrame:
    """Return the rows whose ``url`` is allowed, preserving all input columns regardless of their names."""
    classified = classify_urls(pages, rules, default=default, key=row_as_struct())
    return classified.where(col("verdict") == ALLOW).select("row.*")
