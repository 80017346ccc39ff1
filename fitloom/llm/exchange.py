"""Shuffle many small keys as few packed rows.

Billions of 64-bit keys, each owned by some record, are dealt to buckets by
their top bits. A block of input sends one row per bucket; its keys lie in
binary columns, six bytes each, grouped by owner. Spark shuffles and groups
the rows, NumPy sorts a bucket's keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

LOW = 48
PACKED = "bucket int, keys binary, owners binary, counts binary"


#: Keys that a bucket holds on average, at most; one task sorts them.
BUCKET_KEYS = 4 << 20


def bits_for(tasks: int, keys: int) -> int:
    """Bits of a bucket number, for two buckets a task or more, and buckets of a
    bounded size however many keys there are."""
    return max(3, (2 * tasks - 1).bit_length(), (keys // BUCKET_KEYS).bit_length())


def packed(keys: np.ndarray, owner: np.ndarray, owners: np.ndarray, bits: int) -> list[pa.Array]:
    """Columns of PACKED: `owner` tells for every key its place in `owners`,
    and is ascending."""
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int32)
    keys = keys >> np.uint64(max(0, 64 - LOW - bits))
    order = np.argsort(bucket, kind="stable")
    keys, bucket, owner = keys[order], bucket[order], owner[order]
    low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : LOW // 8]
    runs = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(bucket, prepend=-1)) if len(keys) else order
    counts = np.diff(np.append(runs, len(keys))).astype(np.uint32)
    present, first = np.unique(bucket, return_index=True)
    at, run_at = np.append(first, len(keys)), np.append(np.searchsorted(runs, first), len(runs))
    rows: list[list[bytes]] = [[], [], []]
    for i in range(len(present)):
        rows[0].append(low[at[i] : at[i + 1]].tobytes())
        own = slice(run_at[i], run_at[i + 1])
        rows[1].append(owners[owner[runs[own]]].tobytes())
        rows[2].append(counts[own].tobytes())
    return [pa.array(present, pa.int32()), *(pa.array(r, pa.binary()) for r in rows)]


def joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All binary values of a column as one array; nulls hold nothing."""
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), dtype)


def unpacked(rows: pa.Table, owner: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """Keys (unique within the bucket) and owners of a bucket's rows; `owner`: the
    type that owners were packed with."""
    low = joined(rows.column("keys"), np.uint8).reshape(-1, LOW // 8)
    keys = np.zeros((len(low), 8), np.uint8)
    keys[:, : LOW // 8] = low
    owners = np.repeat(joined(rows.column("owners"), owner), joined(rows.column("counts"), np.uint32))
    return keys.view("<u8").ravel(), owners
