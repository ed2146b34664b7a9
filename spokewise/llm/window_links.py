"""Link each compact window to the first window with the same signature, in a single shuffle of packed windows.

A corpus has roughly one window per twelve bytes, and most signatures are unique. Windows are therefore shuffled as
binary blobs, one per signature bucket, and only expanded into rows if they are linked. When a signature is a hot key
within a batch of texts, only its first window (the leader) goes to the signature bucket. The rest (its followers)
are partitioned by document and left unlinked, to be resolved by a salted join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.llm.compact_windows import permute_hashes

_POSITION_FIELDS = ("id", "version", "center")
WINDOW_DTYPE = np.dtype(
    [(name, "<i8") for name in ("id", "version", "signature")]
    + [(name, "<i4") for name in ("center", "first", "last", "followers")]
)
PACKED_WINDOWS_SCHEMA = "bucket long, windows binary"
_LINKED_WINDOWS_SCHEMA = """
    id long, version long, signature long, center int, first int, last int, followers int,
    source_id long, source_version long, source_center int
"""

# Approximate number of windows to partition and serialize per batch.
_WINDOWS_PER_BATCH = 2**19
# A signature is a hot key if it has more than this many windows in one batch.
_HOT_KEY_THRESHOLD = 8


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def _sort_by_signature_and_position(windows: np.ndarray) -> np.ndarray:
    return windows.take(
        np.lexsort(
            [windows[name] for name in (*reversed(_POSITION_FIELDS), "signature")]
        )
    )


def _occurs_more_than(signatures: np.ndarray, threshold: int) -> np.ndarray:
    """Return a boolean mask of the signatures that occur more than ``threshold`` times."""
    order = signatures.argsort()
    mask = np.empty(len(signatures), bool)
    counts = np.diff(_run_bounds(signatures[order]))
    mask[order] = (counts > threshold).repeat(counts)
    return mask


def _serialize_by_bucket(
    windows: np.ndarray, keys: np.ndarray, bucket_ids: range
) -> pa.RecordBatch:
    """Hash-partition windows by key into one blob per non-empty bucket, transposing bytes for better compression."""
    buckets = (
        (permute_hashes(keys.view(np.uint64), 0) >> 32) * len(bucket_ids) >> 32
    ).astype(np.min_scalar_type(len(bucket_ids)))
    order = buckets.argsort(kind="stable")
    data = windows.view(np.uint8).reshape(-1, WINDOW_DTYPE.itemsize)
    bounds = _run_bounds(buckets[order])
    blobs = [
        data.take(order[start:end], axis=0).T.tobytes()
        for start, end in pairwise(bounds)
    ]
    used_bucket_ids = [
        bucket_ids[bucket] for bucket in buckets[order[bounds[:-1]]].tolist()
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(used_bucket_ids, pa.int64()),
            "windows": pa.array(blobs, pa.binary()),
        }
    )


def _partition_by_signature(
    windows: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket windows by signature. Hot-key followers are instead bucketed by document, under negative bucket ids."""
    is_hot = _occurs_more_than(windows["signature"].copy(), _HOT_KEY_THRESHOLD)
    hot_windows = _sort_by_signature_and_position(windows.compress(is_hot))
    hot_windows = hot_windows.take(_run_bounds(hot_windows)[:-1])
    bounds = _run_bounds(hot_windows["signature"])
    leaders = hot_windows.take(bounds[:-1])
    followers = np.delete(hot_windows, bounds[:-1])
    leaders["followers"] = np.diff(bounds) - 1
    windows_to_link = np.concatenate([windows.compress(~is_hot), leaders])
    yield _serialize_by_bucket(
        windows_to_link, windows_to_link["signature"], range(num_buckets)
    )
    yield _serialize_by_bucket(
        followers, followers["id"] ^ followers["version"], range(-num_buckets, 0)
    )


def pack_windows(
    window_arrays: Iterable[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack ``WINDOW_DTYPE`` arrays into ``PACKED_WINDOWS_SCHEMA`` batches, using ``num_buckets`` signature buckets."""
    buffered, count = [], 0
    for windows in window_arrays:
        buffered.append(windows)
        if (count := count + len(windows)) >= _WINDOWS_PER_BATCH:
            yield from _partition_by_signature(np.concatenate(buffered), num_buckets)
            buffered, count = [], 0
    if count:
        yield from _partition_by_signature(np.concatenate(buffered), num_buckets)


def _link_bucket(bucket: pa.Table) -> pa.Table:
    byte_planes = [
        np.frombuffer(blob.as_buffer(), np.uint8).reshape(WINDOW_DTYPE.itemsize, -1)
        for blob in bucket["windows"]
    ]
    windows = np.frombuffer(
        b"".join(planes.T.tobytes() for planes in byte_planes), WINDOW_DTYPE
    )
    if bucket["bucket"][0].as_py() < 0:
        source_columns = {
            f"source_{name}": pa.nulls(
                len(windows), pa.from_numpy_dtype(WINDOW_DTYPE[name])
            )
            for name in _POSITION_FIELDS
        }
    else:
        has_duplicates = _occurs_more_than(windows["signature"].copy(), 1) | (
            windows["followers"] > 0
        )
        windows = _sort_by_signature_and_position(windows.compress(has_duplicates))
        bounds = _run_bounds(windows["signature"])
        source_indices = bounds[:-1].repeat(np.diff(bounds))
        should_emit = (source_indices != np.arange(len(windows))) | (
            windows["followers"] > 0
        )
        source_columns = {
            f"source_{name}": windows[name][source_indices[should_emit]]
            for name in _POSITION_FIELDS
        }
        windows = windows.compress(should_emit)
    return pa.table(
        {name: windows[name].copy() for name in WINDOW_DTYPE.names} | source_columns
    )


def link_packed_windows(packed: DataFrame) -> DataFrame:
    """Return the windows that repeat an earlier signature, with the first occurrence's position in ``source_*``.

    ``source_*`` is null for hot-key followers. Their source is on the leader window that counts them in its
    ``followers`` column. That leader is emitted even if it is itself the first occurrence.
    """
    return packed.groupBy("bucket").applyInArrow(_link_bucket, _LINKED_WINDOWS_SCHEMA)
