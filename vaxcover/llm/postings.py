"""Find which hashed items occur in several documents, without a row for every item.

Items travel as packed byte arrays, dealt out by their hash into buckets of even size.
An item that many documents share is settled where it is read: of each piece of text at
most two documents carry it on, so no bucket grows with the number of its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Items in one bucket, about. A bucket takes some 100 bytes an item while it is worked on.
BUCKET_ITEMS = 1_000_000

PACKED = "bucket int, settled boolean, keys binary, docs binary, marks binary"


def bucket_count(items: int) -> int:
    """Buckets for so many items."""
    return max(16, -(-items // BUCKET_ITEMS))


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, all first bytes first, which packs well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _values(planes: bytes, width: int, kind: type) -> np.ndarray:
    out = np.zeros((len(planes) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, -1).T
    return out.reshape(-1).view(kind)


def _holders(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items sorted by key and document: where each key begins, and the rank of the
    document among those that hold the key."""
    new_key = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    new_doc = new_key | np.append(True, docs[1:] != docs[:-1]) if len(keys) else new_key
    heads = np.flatnonzero(new_key)
    count = np.cumsum(new_doc)
    return heads, count - np.repeat(count[heads], np.diff(np.append(heads, len(keys)))) if len(keys) else count


def packed(keys: np.ndarray, docs: np.ndarray, marks: np.ndarray | None, place: np.ndarray, buckets: int,
           width: int, carriers: int) -> Iterator[dict]:
    """Rows of ``PACKED`` for items given in ascending order of ``docs``.

    ``place`` (32-bit) decides the bucket and must be equal for equal keys. The first
    ``carriers`` documents of each key carry it on; what the others hold is settled.
    """
    order = np.argsort(keys, kind="stable")
    rank = np.empty(len(keys), np.int64)
    rank[order] = _holders(keys[order], docs[order])[1]
    bucket = (place.astype(np.uint64) * np.uint64(buckets)) >> np.uint64(32)
    bucket = np.where(rank < carriers, bucket.astype(np.int64), buckets)
    # in a bucket items stay in the order of their documents, whose ids then take next to no space
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 2))
    for b in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[b]:cuts[b + 1]]
        settled = b == buckets
        yield {"bucket": int(-1 - rows[0] % buckets if settled else b), "settled": bool(settled),
               "keys": b"" if settled else _planes(keys[rows], width), "docs": _planes(docs[rows], 8),
               "marks": b"" if marks is None else marks[rows].astype(np.uint32).tobytes()}


def record_batch(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """One Arrow batch of ``PACKED`` rows."""
    rows = list(rows)
    if rows:
        kinds = {"bucket": pa.int32(), "settled": pa.bool_(), "keys": pa.binary(), "docs": pa.binary(), "marks": pa.binary()}
        yield pa.RecordBatch.from_pydict({k: pa.array([r[k] for r in rows], t) for k, t in kinds.items()})


def shared_items(items: DataFrame, width: int, later_only: bool,
                 result: Callable[[np.ndarray, np.ndarray], dict], schema: str) -> DataFrame:
    """The items that several documents hold, bucket by bucket.

    ``items`` has the columns of ``PACKED``. With ``later_only``, the document with the
    smallest id is left out of what an item returns. ``result`` turns documents and marks
    into columns of ``schema``.
    """
    def work(table: pa.Table) -> pa.Table:
        parts = table.to_pydict()
        docs = [_values(x, 8, np.int64) for x in parts["docs"]]
        marks = [np.frombuffer(x, np.uint32) if x else np.zeros(len(d), np.uint32) for x, d in zip(parts["marks"], docs, strict=True)]
        docs, marks = np.concatenate(docs), np.concatenate(marks)
        if not parts["settled"][0]:
            keys = np.concatenate([_values(x, width, np.uint64) for x in parts["keys"]])
            order = np.lexsort((docs, keys))
            keys, docs, marks = keys[order], docs[order], marks[order]
            heads, rank = _holders(keys, docs)
            tails = np.append(heads[1:], len(keys)) - 1
            found = rank > 0 if later_only else np.repeat(rank[tails] > 0, tails - heads + 1)
            docs, marks = docs[found], marks[found]
        return pa.table(result(docs, marks))

    return items.groupBy("bucket").applyInArrow(work, schema)
