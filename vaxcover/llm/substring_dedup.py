"""Remove passages that an earlier document already has, by seed and extend.

Seeds: in every window of the passage length, the word 5-gram with the smallest hash is the
window's anchor. Equal windows pick the same anchor, so documents that repeat a passage join
on it; only one 5-gram in five is an anchor. Extension: around each anchor that several
documents hold, the match grows to all windows whose anchor it is, and windows that an
earlier document also has are kept. Overlapping ones merge into maximal repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.llm import postings
from vaxcover.llm.wordhash import Words, chunks, sequences, words_of

#: Words in a seed.
SEED_WORDS = 5


_WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of every whole window, the place of its anchor and the hashes of all seeds."""
    seeds = sequences(words.hashes, SEED_WORDS)
    size = max(0, len(words.hashes) - window + 1)
    text = words.text_of()
    least, place = seeds[:size].copy(), np.zeros(size, np.int64)
    for k in range(1, window - SEED_WORDS + 1):
        smaller = seeds[k:k + size] < least
        least[smaller] = seeds[k:k + size][smaller]
        place[smaller] = k
    starts = np.flatnonzero(text[:size] == text[window - 1:window - 1 + size])
    return starts, starts + place[starts], seeds


def _seeds(window: int, buckets: int):
    """Anchors of all documents, marked with their place in the document."""
    def work(batches):
        for ids, texts, _ in chunks(batches):
            words = words_of(texts)
            _, anchors, seeds = _anchors(words, window)
            anchors = np.unique(anchors)
            text = words.text_of()[anchors]
            keys = seeds[anchors]
            yield from postings.record_batch(postings.packed(
                keys, ids[text], anchors - words.first[text], keys >> np.uint64(32), buckets, 5, 2))
    return work


def _windows(window: int, buckets: int):
    """Windows around the anchors that several documents hold, dealt out by their anchor."""
    def work(batches):
        for ids, texts, rows in chunks(batches):
            words = words_of(texts)
            starts, anchors, seeds = _anchors(words, window)
            held = rows.column("anchors")
            places = held.flatten().to_numpy() + np.repeat(words.first[:-1], pa.compute.list_value_length(held).to_numpy())
            near = np.isin(anchors, places)
            starts, anchors = starts[near], anchors[near]
            text = words.text_of()[starts]
            yield from postings.record_batch(postings.packed(
                sequences(words.hashes, window)[starts], ids[text], starts - words.first[text],
                seeds[anchors] >> np.uint64(32), buckets, 8, 1))
    return work


def _places(docs: np.ndarray, marks: np.ndarray) -> dict:
    return {"doc_id": docs, "place": marks.astype(np.int32)}


def _runs(docs: np.ndarray, marks: np.ndarray) -> dict:
    """Merge windows that start at consecutive words into runs."""
    order = np.lexsort((marks, docs))
    docs, marks = docs[order], marks[order].astype(np.int64)
    breaks = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1] + 1))) if len(docs) else np.zeros(0, int)
    tails = np.append(breaks[1:], len(docs)) - 1 if len(docs) else breaks
    return {"doc_id": docs[breaks], "start": marks[breaks].astype(np.int32), "last": marks[tails].astype(np.int32)}


def repeated_runs(documents: DataFrame, window: int = 13) -> DataFrame:
    """Runs of word windows that a document with a smaller id also has.

    Returns ``doc_id`` and ``runs``, an array of ``start`` and ``last``: the first words of
    the run's first and last window. Documents without repeats are absent.
    """
    volume = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    seeds = documents.mapInArrow(_seeds(window, postings.bucket_count(volume // 25)), postings.PACKED)
    shared = (postings.shared_items(seeds, 5, False, _places, "doc_id long, place int")
              .groupBy("doc_id").agg(F.collect_list("place").alias("anchors")))
    windows = documents.join(shared, "doc_id").mapInArrow(_windows(window, postings.bucket_count(volume // 10)), postings.PACKED)
    return (postings.shared_items(windows, 8, True, _runs, "doc_id long, start int, last int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "last")).alias("runs")))


def spaced_out(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone``, its other white space as it was. Of the
    gaps before and behind a cut, the one with more line breaks stays."""
    gaps = _WORD.split(text)
    words = _WORD.findall(text)
    out, gap = [], gaps[0]
    for word, cut, after in zip(words, gone, gaps[1:], strict=True):
        if cut:
            gap = max(gap, after, key=lambda g: (g.count(b"\n"), len(g)))
        else:
            out += [gap, word]
            gap = after
    return b"".join([*out, gap]) if out else b""


def _without(window: int, keep_space: bool):
    """Drop the words that runs cover and say what is left."""
    def cut(text: str | None, runs: list[dict] | None) -> tuple[int, int, str]:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for run in runs or ():
            gone[run["start"]:run["last"] + window] = True
        if keep_space:
            return len(words), int(gone.sum()), spaced_out(text.encode(), gone).decode() if runs else text or ""
        kept = [w for w, g in zip(words, gone, strict=True) if not g] if runs else words
        return len(words), int(gone.sum()), b" ".join(kept).decode()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                done = [cut(t.as_py(), r.as_py()) for t, r in zip(rows.column("text"), rows.column("runs"), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n_words": [d[0] for d in done], "n_removed": [d[1] for d in done],
                    "kept_text": pa.array([d[2] for d in done], pa.string())})
    return work


def without_repeats(documents: DataFrame, window: int = 13, keep_space: bool = False) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start in a document
    with a smaller ``doc_id``.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    runs without ASCII white space, compared as they are. All windows are judged on the
    input, so the first document of each passage keeps it. Repeats inside one document stay.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined
    by one space, or by the white space they had with ``keep_space``. Null and empty texts have
    no words; rows with a null id are left out; an empty table gives none.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    # both joins need the texts dealt out by document, so Spark shuffles them once and reads them twice
    return docs.join(repeated_runs(docs, window), "doc_id", "left").mapInArrow(
        _without(window, keep_space), "doc_id long, n_words long, n_removed long, kept_text string")
