"""Token ids of a corpus in ORC files, in document order.

ORC keeps integers in stripes with run-length encoding. Each stripe has minimum and maximum
document ids for every few thousand rows and a Bloom filter over them, so a reader of some
documents skips the rest, and a reader of all takes stripes in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaxcover.llm.bpe import byte_symbols
from vaxcover.llm.wordhash import WHITE_SPACE, chunks, hashed, word_bytes

#: ORC settings: what readers can skip by, and how finely.
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}

#: Words, and parts of words, whose ids a task keeps, about 200 bytes each.
KEPT_WORDS = 500_000

#: Words of Latin letters with ASCII signs behind them, if any, but no apostrophe. For these the
#: vocabulary's normaliser and splitter do no more than lower-case and part letters from signs.
_PLAIN_WORD = re.compile("([A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]*)([!-&(-/:-@\\[-`{-~]*)")


class WordCoder:
    """Ids of single words. Plain words go straight to the vocabulary's merges, which takes
    a fifth of the time of the whole tokenizer; all others take the whole way."""

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_file(vocabulary)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.merges = self.whole.model
        self.symbols = dict(enumerate(byte_symbols()))
        self.parts = {"": b""}

    def _plain(self, part: str) -> bytes:
        part = part.lower()
        if part not in self.parts:
            symbols = part.encode().decode("latin-1").translate(self.symbols)
            self.parts[part] = array("i", [t.id for t in self.merges.tokenize(symbols)]).tobytes()
        return self.parts[part]

    def encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word as 32-bit integers."""
        if len(self.parts) > KEPT_WORDS:
            self.parts = {"": b""}
        found, others = {}, []
        for word in words:
            if plain := _PLAIN_WORD.fullmatch(word.decode()):
                found[word] = self._plain(plain[1]) + self._plain(plain[2])
            else:
                others.append(word)
        for low in range(0, len(others), 2_000):
            some = others[low:low + 2_000]
            codes = self.whole.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            found.update((w, np.array(c.ids, np.int32).tobytes()) for w, c in zip(some, codes, strict=True))
        return found


class CorpusCoder:
    """Ids of whole texts. Each word is known by its hash and encoded once; texts are then put
    together by indexing one array of ids."""

    def __init__(self, vocabulary: str):
        self.coder = WordCoder(vocabulary)
        self._forget()

    def _forget(self) -> None:
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = self.coder.encode(words)
        ids = [found[w] for w in words]
        known, number = np.append(self.known, hashes), np.append(self.number, len(self.ends) - 1 + np.arange(len(words)))
        order = np.argsort(known, kind="stable")
        self.known, self.number = known[order], number[order]
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(i) // 4 for i in ids], dtype=np.int64))
        self.ids = np.append(self.ids, np.frombuffer(b"".join(ids), np.int32))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of each text, with ``end_id`` behind them."""
        data, heads, first = word_bytes(texts, WHITE_SPACE)
        hashes, sample, word = np.unique(hashed(data, heads, False), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        whole, ends = data.tobytes(), np.append(heads[1:], len(data))
        self._learn(hashes[new], [whole[heads[i]:ends[i]] for i in sample[new]])
        number = self.number[np.searchsorted(self.known, hashes)][word]
        sizes = self.ends[number + 1] - self.ends[number]
        until = np.append(0, np.cumsum(sizes))
        source = np.arange(until[-1]) + np.repeat(self.ends[number] - until[:-1], sizes)
        # one more id behind each text
        text_ends = until[first] + np.arange(len(first))
        out = np.full(text_ends[-1], end_id, np.int32)
        inside = np.ones(len(out), bool)
        inside[text_ends[1:] - 1] = False
        out[inside] = self.ids[source]
        return pa.ListArray.from_arrays(pa.array(text_ends.astype(np.int32)), pa.array(out))


def write_tokens(documents: DataFrame, vocabulary: str, end_id: int, path: str) -> None:
    """Encode every whole text, append ``end_id`` and write ORC files in ascending ``doc_id``.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. The
    vocabulary must drop white space, as it lets equal words share one encoding, lower-case
    letters, and part letters from signs. Null and empty texts hold the end id alone; rows with a null id are left out. The files have
    ``doc_id``, ``part`` (ranges of ids, in order) and ``token_ids``.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark keeps the cores busy already; threads of the library's own only take memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = CorpusCoder(vocabulary)
        for _, texts, rows in chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "token_ids": coder.encode(texts, end_id)})

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(work, "doc_id long, token_ids array<int>")
     .select("doc_id", F.spark_partition_id().alias("part"), "token_ids")
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_tokens`` wrote. Filters on ``doc_id`` reach the ORC reader."""
    return spark.read.schema("doc_id long, part int, token_ids array<int>").orc(path)


def token_index(tokens: DataFrame) -> DataFrame:
    """Where each document lies in the corpus as one row of ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            ends = ids.offsets.to_numpy()
            values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": batch.column("part"), "n_tokens": np.diff(ends).astype(np.int64),
                "ids_crc32": np.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], np.int64)})

    rows = tokens.select("doc_id", "part", "token_ids").mapInArrow(work, "doc_id long, part int, n_tokens long, ids_crc32 long")
    # ids before each part: one row per part, so this window stays small
    parts = tokens.groupBy("part").agg(F.sum(F.size("token_ids")).alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n_tokens")
    return rows.join(before, "part").select("doc_id", (F.col("before") + inside).alias("start"), "n_tokens", "ids_crc32")
