"""Byte-pair encoding of whole texts and back, with many words merged at once in numpy.

Character classes cut all texts of a chunk into words, and equal words are encoded once.
The symbols of all new words lie in one flat array. Each round finds, by binary search over
the sorted keys of all known pairs, the lowest-ranked pair of every word and merges it
wherever it occurs there; only pairs that touch a merge are looked up again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.llm.wordhash import chunks, run_hashes

#: Words whose ids a task keeps; beyond it they are encoded anew. About 50 bytes each.
KEPT_WORDS = 2_000_000

_NONE = np.iinfo(np.int64).max
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


def character_kinds() -> np.ndarray:
    """For each code point: letter, number, white space or other sign."""
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = ord("-")  # surrogates are no characters
    everything = points.tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, _SIGN, np.uint8)
    for kind, name in ((_LETTER, "L"), (_NUMBER, "N"), (_SPACE, "White_Space")):
        for run in regex.finditer(rf"\p{{{name}}}+", everything):
            kinds[run.start():run.end()] = kind
    return kinds


def word_starts(codes: np.ndarray, kinds: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Where the words of byte-level vocabularies begin in texts laid end to end.

    ``codes`` are code points, ``kinds`` their character classes, and ``heads`` marks the first of each text. A word is a run of
    letters, of numbers or of signs, with one space before it if there is one. Other white
    space is a word of its own. English endings such as 's and 'll are cut off wherever an
    apostrophe begins a word.
    """
    kind = kinds[codes]
    starts = heads.copy()
    starts[1:] |= kind[1:] != kind[:-1]
    goes_on = np.append(~heads[1:], False)
    final = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & goes_on[:-1])
    starts[final] = True
    starts[final[codes[final] == 32] + 1] = False

    quote = np.flatnonzero(starts & (codes == 39) & goes_on)
    second = codes[quote + 1]
    short = quote[np.isin(second, [ord(c) for c in "stmd"])]
    long = quote[goes_on[quote + 1]]
    pair = codes[long + 1].astype(np.int64) << 32 | codes[np.minimum(long + 2, len(codes) - 1)]
    long = long[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    for at, size in ((short, 2), (long, 3)):
        starts[at + 1] = False
        starts[(at + size)[at + size < len(codes)]] = True
    return starts


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``starts``, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BytePairCoder:
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizer JSON."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        vocab = spec["model"]["vocab"]
        symbols = byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = np.array([vocab[s] for s in symbols], np.int64)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items()}
        self.token_bytes |= {i: t.encode() for t, i in special.items()}
        self.special = special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = max(self.token_bytes) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)  # by rank
        self.kinds = character_kinds()
        self._forget()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids; the highest number for pairs that never merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NONE)

    def merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words given as bytes laid end to end, and how many ids each word has."""
        ids = self.byte_ids[symbols]
        word = np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(ids), _NONE)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        done = []
        while len(ids):
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(heads, len(ids)))
            least = np.minimum.reduceat(rank, heads)
            live = np.repeat(least != _NONE, sizes)
            done.append((word[~live], ids[~live]))
            ids, word, rank = ids[live], word[live], rank[live]
            at = np.flatnonzero(rank == np.repeat(least[least != _NONE], sizes[least != _NONE]))
            # of pairs that overlap, as in "aaa", every other one merges
            run = np.flatnonzero(np.append(True, np.diff(at) > 1)) if len(at) else at
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            fresh = np.zeros(len(ids), bool)
            fresh[at] = True
            ids, word, rank, fresh = ids[stay], word[stay], rank[stay], fresh[stay]
            touched = np.flatnonzero(fresh | np.append(fresh[1:], False))
            rank[touched] = _NONE
            touched = touched[touched < len(ids) - 1]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self._rank(ids[touched], ids[touched + 1])
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (ids, ids)
        return ids[np.argsort(word, kind="stable")].astype(np.uint32), np.bincount(word, minlength=len(lengths))

    def _forget(self) -> None:
        """Keep no words but the special tokens."""
        marks = [np.frombuffer(t.encode(), np.uint8) for t in self.special]
        hashes = np.concatenate([run_hashes(m, np.zeros(1, np.int64)) for m in marks]) if marks else np.zeros(0, np.uint64)
        order = np.argsort(hashes)
        self.known, self.number = hashes[order], order
        self.ids, self.ends = np.array([*self.special.values()], np.uint32), np.arange(len(marks) + 1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian unsigned 32-bit integers."""
        parts = [self.special_pattern.split(t) if self.special_pattern else [t] for t in texts]
        flat = [p for part in parts for p in part if p]
        codes = np.frombuffer("".join(flat).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return [b""] * len(texts)
        at = np.append(0, np.cumsum([len(p) for p in flat]))
        heads = np.zeros(len(codes), bool)
        heads[at[:-1]] = True
        starts = word_starts(codes, self.kinds, heads)
        for k in [k for k, p in enumerate(flat) if p in self.special]:
            starts[at[k] + 1:at[k + 1]] = False

        data = np.frombuffer("".join(flat).encode(), np.uint8)
        byte_at = np.flatnonzero((data & 0xC0) != 0x80)[starts]
        hashes, sample, word = np.unique(run_hashes(data, byte_at), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self._forget()
        place = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = self.known[place] != hashes if len(self.known) else np.ones(len(hashes), bool)
        lengths = np.diff(np.append(byte_at, len(data)))[sample[new]]
        symbols = data[_spans(byte_at[sample[new]], lengths)]
        ids, sizes = self.merge_words(symbols, lengths)
        known, number = np.append(self.known, hashes[new]), np.append(self.number, len(self.ends) - 1 + np.arange(len(lengths)))
        order = np.argsort(known, kind="stable")
        self.known, self.number = known[order], number[order]
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, ids)

        number = self.number[np.searchsorted(self.known, hashes)][word]
        sizes = self.ends[number + 1] - self.ends[number]
        out = self.ids[_spans(self.ends[number], sizes)].astype("<u4", copy=False)
        text_at = np.append(0, np.cumsum([sum(map(len, part)) for part in parts]))
        ends = np.append(0, np.cumsum(sizes))[np.searchsorted(np.flatnonzero(starts), text_at)]
        return [out[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Strings of
    special tokens in a text become those tokens, as in the tokenizer itself. Returns
    ``doc_id``, ``n_tokens`` and ``token_ids``: little-endian unsigned 32-bit integers.
    Null and empty texts have no tokens. ``vocabulary`` is a file that every task can open.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(vocabulary)
        for _, texts, rows in chunks(batches):
            ids = coder.encode([t or "" for t in texts.to_pylist()])
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_tokens": [len(i) // 4 for i in ids],
                                              "token_ids": pa.array(ids, pa.binary())})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, n_tokens long, token_ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``, to what ``encode_texts`` returns."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(vocabulary)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = batch.slice(low, 500)
                texts = [coder.decode(x or b"") for x in rows.column("token_ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])

    columns = ["doc_id", "n_tokens", "token_ids"]
    return encoded.select(columns).mapInArrow(work, "doc_id long, n_tokens long, token_ids binary, text string")
