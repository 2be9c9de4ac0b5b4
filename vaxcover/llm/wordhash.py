"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes that are not separators, so texts never become Python strings.
Equal words have equal hashes; different ones collide with odds of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time. One document is never cut, however long it is.
CHUNK_BYTES = 4 << 20

#: ASCII white space: the separators of words in the corpus operators.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SAME_CASE = _BYTE.copy()
_SAME_CASE[65:91] = _BYTE[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(data: np.ndarray, heads: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Hash of each run of bytes; runs begin at ``heads`` and cover all of ``data``."""
    lengths = np.diff(np.append(heads, len(data)))
    power = np.cumprod(np.full(int(lengths.max(initial=1)), _STEP))
    offset = np.arange(len(data)) - np.repeat(heads, lengths)
    return mixed(np.add.reduceat(values[data] * power[offset], heads) + lengths.astype(np.uint64))


@dataclass
class Words:
    """The words of several texts: text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    first: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text begins; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def word_bytes(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all words end to end, where each word begins in them, and the first word of
    each text, with the number of all words last."""
    data, ends = string_bytes(texts)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    return data[inside], np.cumsum(inside)[starts] - 1, np.searchsorted(starts, ends)


def words_of(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Hash every word of every text; ``fold_case`` makes A-Z equal to a-z."""
    data, heads, first = word_bytes(texts, separators)
    return Words(first, hashed(data, heads, fold_case))


def hashed(data: np.ndarray, heads: np.ndarray, fold_case: bool) -> np.ndarray:
    """Hashes of words given as ``word_bytes`` returns them."""
    return run_hashes(data, heads, _SAME_CASE if fold_case else _BYTE) if len(heads) else np.zeros(0, np.uint64)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values that start at each place; the last ``n - 1`` places have none."""
    size = max(0, len(hashes) - n + 1)
    total = np.full(size, n, np.uint64)
    for k in range(n):
        total += hashes[k:k + size] * _PLACE[k]
    return mixed(total)


def chunks(batches: Iterator[pa.RecordBatch], id_column: str = "doc_id",
           text_column: str = "text") -> Iterator[tuple[np.ndarray, pa.Array, pa.RecordBatch]]:
    """Ids and texts of a few megabytes at a time, in ascending id order within each piece,
    with the rows they came from."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pa.compute.binary_length(batch.column(text_column)).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            rows = batch.slice(low, high - low)
            rows = rows.take(pa.array(np.argsort(rows.column(id_column).to_numpy(zero_copy_only=False), kind="stable")))
            yield rows.column(id_column).to_numpy(zero_copy_only=False), rows.column(text_column), rows
