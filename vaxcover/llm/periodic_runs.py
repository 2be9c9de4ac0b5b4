"""Stretches of words that repeat with a fixed period, found along diagonals of equal words.

A word that occurs again ``q`` words later lies on diagonal ``q``. A text is read once, word
by word: each word's earlier occurrence lengthens the diagonal of its distance, and a diagonal
that ends after enough words is a run. Common words occur too often to follow all their
occurrences, so words are compared together with those behind them, in lengths of 1, 2, 4 and
so on. Among stretches at least as long as the period the last occurrence lies exactly one
period back, so one occurrence for each length is enough, and no run is missed. Each length
looks only at words whose half as long stretch occurs twice, which few do in common prose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.llm.wordhash import WHITE_SPACE, chunks, hashed, mixed, word_bytes

_LEFT, _TEXT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = 6, min_repeats: int = 4) -> np.ndarray:
    """Runs in texts laid end to end; ``first`` has each text's first word, and the end last.

    A run is a stretch with smallest period ``q`` that is at least ``min_words`` long and
    ``min_repeats`` (3 or more) times ``q``, and that no neighbouring word extends. Returns
    one row per run, ordered by start and period: start in ``words``, length, period.
    """
    if min_repeats < 3:
        raise ValueError("runs of fewer than three periods can't be told by one occurrence")
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    end = first[1:][text]
    same = mixed(words + text.astype(np.uint64) * _TEXT)  # texts have no word in common
    alive, width, found = np.arange(len(words)), 1, [np.zeros((0, 3), np.int64)]
    while True:
        # periods of this width are longer than half of it
        alive = alive[(alive + width <= end[alive]) & (sizes[text[alive]] >= min_repeats * (width // 2 + 1))]
        if not len(alive):
            break
        order = np.argsort(same[alive], kind="stable")
        place, value = alive[order], same[alive[order]]
        again = np.flatnonzero(value[1:] == value[:-1]) + 1
        at, lag = place[again], place[again] - place[again - 1]
        near = (lag <= width) & (lag > width // 2)
        at, lag = at[near], lag[near]
        order = np.argsort(at)
        at, lag = at[order], lag[order]
        # a diagonal goes on while the next word has the same distance
        heads = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0))) if len(at) else at
        lengths = np.diff(np.append(heads, len(at)))
        period = lag[heads]
        found.append(np.stack([at[heads] - period, lengths + period + width - 1, period], 1))
        alive = np.unique(np.append(place[again], place[again - 1]))
        longer = same.copy()
        longer[:len(same) - width] = mixed(same[:len(same) - width] * _LEFT + same[width:])
        same, width = longer, 2 * width
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, min_repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_text(data: np.ndarray, heads: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The words marked in ``keep`` of each text, joined by one space."""
    lengths = np.diff(np.append(heads, len(data)))
    spaced = np.full(len(data) + len(heads), 32, np.uint8)
    spaced[np.arange(len(data)) + np.repeat(np.arange(len(heads)), lengths)] = data
    stays = np.repeat(keep, lengths + 1)
    # no space behind the last word that stays in a text
    kept = np.flatnonzero(keep)
    text = np.searchsorted(first, kept, side="right")
    last = kept[np.append(text[1:] != text[:-1], True)] if len(kept) else kept
    word_ends = np.cumsum(lengths + 1)
    stays[word_ends[last] - 1] = False
    ends = np.append(0, np.cumsum(stays))[np.append(0, word_ends)[first]]
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(spaced[stays])).cast(pa.string())


def collapse_periodic_runs(documents: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Find the runs of every whole text and cut each down to one period.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    parted by ASCII white space. Returns one row per document: ``doc_id``, ``runs`` (their
    ``start`` as a word number from 0, ``length`` and ``period`` in words, by start and
    period) and ``text``, the words that no run holds after its first period, joined by one
    space. Texts that are null or have no words have no runs and an empty text. Repeated
    rows each give a row; an empty table gives none.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, rows in chunks(batches):
            data, heads, first = word_bytes(texts, WHITE_SPACE)
            runs = find_runs(hashed(data, heads, False), first, min_words, min_repeats)
            cover = np.zeros(len(heads) + 1, np.int64)
            np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
            np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
            text = np.searchsorted(first, runs[:, 0], side="right") - 1
            fields = {"start": runs[:, 0] - first[text], "length": runs[:, 1], "period": runs[:, 2]}
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], first).astype(np.int32)),
                                             pa.StructArray.from_arrays([pa.array(x) for x in fields.values()], [*fields]))
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "runs": lists,
                                              "text": kept_text(data, heads, first, np.cumsum(cover[:-1]) == 0)})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
