"""Join documents whose sets of word 5-grams are similar, and group what links.

Exact for any Jaccard threshold, in four steps:

1. A 5-gram that only one document has can't be shared. Documents in which fewer than the
   threshold's share of 5-grams occurs elsewhere link with nothing and drop out.
2. Documents with equal sets are one set from here on.
3. Two linked sets share several of the first of their 5-grams in hash order. Each such
   5-gram sends its documents to the best-connected document that has it. A set stays away
   from the groups to which the fewest of its 5-grams lead, as long as linked sets still
   meet in at least one group.
4. In a group, an inverted index answers one set after another, skipping on two levels:
   its lists are sorted by set size, so the blocks of sets too small or too large are never
   read, and similar sets follow each other, so that each takes over the counts of the one
   before it and corrects them by the few 5-grams in which the two differ. Sets already known
   to be connected aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.llm import postings
from vaxcover.llm.components import components
from vaxcover.llm.wordhash import Words, chunks, sequences, words_of
from vaxcover.runtime import broadcast_if_small, checkpointed, scratch_dir

#: Sets compared in one task. Larger groups are cut into blocks, and blocks meet in pairs.
BLOCK_SETS = 2048

#: Documents whose counts are added up in one task, about.
PART_DOCUMENTS = 20_000

#: Bytes of each 5-gram's hash that are compared when looking for 5-grams held elsewhere.
#: Within a bucket of a million, one in 17 is taken for another; too many hits only keep a
#: document for step 3.
_KEY_BYTES = 3


def shingle_sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of ``n`` words in a row, text by text. A shorter text is one
    item as a whole; a text without words has none."""
    grams = sequences(words.hashes, n)
    for low, high in zip(words.first[:-1], words.first[1:], strict=True):
        if high - low >= n:
            yield np.unique(grams[low:high - n + 1])
        else:
            yield sequences(words.hashes[low:high], high - low) if high > low else grams[:0]


def _shares_needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest items that a set of this size shares with any set it links with."""
    return -(-percent * size // 100)


def _profile(n: int):
    """Per document: the size of its set and a 128-bit signature of the set."""
    def work(batches):
        for ids, texts, _ in chunks(batches):
            sets = list(shingle_sets(words_of(texts, fold_case=True), n))
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "n_shingles": [len(s) for s in sets],
                "sum_sign": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "xor_sign": np.array([np.bitwise_xor.reduce(s * (s | np.uint64(1))) if len(s) else 0 for s in sets], np.uint64).view(np.int64)})
    return work


def _items(n: int, buckets: int):
    def work(batches):
        for ids, texts, _ in chunks(batches):
            sets = list(shingle_sets(words_of(texts, fold_case=True), n))
            keys = np.concatenate(sets)
            docs = np.repeat(ids, [len(s) for s in sets])
            yield from postings.record_batch(postings.packed(keys, docs, None, keys >> np.uint64(32), buckets, _KEY_BYTES, 2))
    return work


def _count_by_doc(parts: int):
    """Shared items of each document in one bucket, packed into a row for each part of the ids."""
    def result(docs: np.ndarray, _: np.ndarray) -> dict:
        ids, counts = np.unique(docs, return_counts=True)
        order = np.argsort(ids % parts, kind="stable")
        ids, counts = ids[order], counts[order]
        part, heads = np.unique(ids % parts, return_index=True)
        cuts = [*heads, len(ids)]
        return {"part": pa.array(part, pa.int64()), **{name: pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
                                                       for name, values in (("docs", ids), ("counts", counts))}}
    return result


def _sum_by_doc(table: pa.Table) -> pa.Table:
    """Add up what all buckets found for the documents of one part."""
    docs, counts = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("docs", "counts"))
    ids, place = np.unique(docs, return_inverse=True)
    return pa.table({"doc_id": ids, "shared": np.bincount(place, counts).astype(np.int64)})


def _sets(n: int):
    def work(batches):
        for ids, texts, rows in chunks(batches):
            sets = shingle_sets(words_of(texts, fold_case=True), n)
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "shared": rows.column("shared"),
                                              "items": pa.array([s.tobytes() for s in sets], pa.binary())})
    return work


def _spare(size: int, percent: int) -> int:
    """How many of its first items a set may leave out: so few that it still meets all it links with."""
    return size * percent // 3000


def _first_items(percent: int):
    """Each set's first items in hash order.

    Two linked sets have more of them in common than both together may leave out: a set lacks
    at most ``size - _shares_needed`` items of the other, and the rest of its first items
    covers its own spare ones and those of the largest set that it can link with.
    """
    def work(batches):
        for batch in batches:
            for doc, shared, items in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "shared", "items")), strict=True):
                items = np.frombuffer(items, np.int64)
                size = len(items)
                spare = _spare(size, percent)
                few = items[:size - _shares_needed(size, percent) + spare + _spare(100 * size // percent, percent) + 1]
                # the better a set is connected and the smaller its id, the higher its rank as a meeting place
                yield pa.RecordBatch.from_pydict({"item": few, "doc_id": np.full(len(few), doc), "spare": np.full(len(few), spare),
                                                  "lonely": np.full(len(few), 1 - shared / size)})
    return work


class SetIndex:
    """Inverted index over sets of hashed items, its lists sorted by set size.

    ``read`` counts the list entries that answers have taken so far.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.by_size = np.argsort(self.sizes, kind="stable")
        self.sorted_sizes = self.sizes[self.by_size]
        owner = np.repeat(np.arange(len(sets)), self.sorted_sizes)
        self.items, number = np.unique(np.concatenate([sets[i] for i in self.by_size]), return_inverse=True)
        # one key for each entry: its list, then its set's place by size
        self.entries = np.sort(number * len(sets) + owner)
        self.counts = np.zeros(len(sets), np.int64)
        self.last, self.low, self.high, self.read = self.items[:0], 0, 0, 0

    def _add(self, items: np.ndarray, sign: int, low: int, high: int) -> None:
        """Count the items for the sets from ``low`` to ``high`` by size; the rest of each list is skipped."""
        if low >= high:
            return
        at = np.searchsorted(self.items, items)
        inside = at < len(self.items)
        at = at[inside][self.items[at[inside]] == items[inside]] * len(self.sizes)
        begin = np.searchsorted(self.entries, at + low)
        lengths = np.searchsorted(self.entries, at + high) - begin
        total = int(lengths.sum())
        if total:
            places = np.repeat(begin - np.append(0, np.cumsum(lengths)[:-1]), lengths) + np.arange(total)
            self.counts += sign * np.bincount(self.entries[places] % len(self.sizes), minlength=len(self.counts))
            self.read += total

    def linked(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Indexes of the sets whose Jaccard similarity with ``query`` reaches ``percent``."""
        # the block of sets whose size allows a link
        low = int(np.searchsorted(self.sorted_sizes, _shares_needed(len(query), percent)))
        high = int(np.searchsorted(self.sorted_sizes, 100 * len(query) // percent, "right"))
        gone, new = np.setdiff1d(self.last, query, True), np.setdiff1d(query, self.last, True)
        kept_low, kept_high = max(low, self.low), min(high, self.high)
        if len(gone) + len(new) < len(query) and kept_low < kept_high:
            # take over what the last set has in common with the sets of both blocks
            self.counts[:kept_low] = self.counts[kept_high:] = 0
            self._add(gone, -1, kept_low, kept_high)
            self._add(new, 1, kept_low, kept_high)
            self._add(query, 1, low, kept_low)
            self._add(query, 1, kept_high, high)
        else:
            self.counts[:] = 0
            self._add(query, 1, low, high)
        self.last, self.low, self.high = query, low, high
        common = self.counts[low:high]
        hit = 100 * common >= percent * (self.sorted_sizes[low:high] + len(query) - common)
        return self.by_size[low:high][hit]


def similar_next(sets: list[np.ndarray]) -> np.ndarray:
    """Rank of each set in an order in which similar ones tend to follow each other: by smallest
    item, which two sets share with the odds of their similarity, then by the next."""
    firsts = np.array([[s[min(k, len(s) - 1)] for k in range(3)] for s in sets])
    rank = np.empty(len(sets), np.int64)
    rank[np.lexsort(firsts.T[::-1])] = np.arange(len(sets))
    return rank


def group_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among ``left``, or between ``left`` and ``right``.

    Positions count through both lists. Pairs inside one connected part are skipped: each
    answered set is compared with all, and sets of the largest part never need an answer,
    since any link that leaves it is found from its other end.
    """
    index = SetIndex(left if right is None else right)
    shift = 0 if right is None else len(left)
    root = np.arange(len(left) + (len(right) if right is not None else 0))
    waiting = np.ones(len(left), bool)
    links = []
    rank = similar_next(left)
    place = int(rank.argmin())
    while waiting.any():
        waiting[place] = False
        met = index.linked(left[place], percent) + shift
        fresh = np.unique(root[met], return_index=True)[1]
        fresh = met[fresh][root[met[fresh]] != root[place]]
        if len(fresh):
            links += [(place, int(x)) for x in fresh]
            root[np.isin(root, root[fresh])] = root[place]
        parts = np.bincount(root)
        if right is None:
            outside = np.flatnonzero(waiting & (root != parts.argmax()))
        else:  # a set of the left needs no answer once all of the right is in its part
            outside = np.flatnonzero(waiting & (np.bincount(root[shift:], minlength=len(parts))[root[:shift]] < len(right)))
        if not len(outside):
            break
        after = outside[rank[outside] > rank[place]]  # the next in the order of likeness, then from its start again
        after = after if len(after) else outside
        place = int(after[rank[after].argmin()])
    return links


def _meet(percent: int):
    """Links among the sets of one group, or between two blocks of a large one."""
    def work(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        side = table.column("side").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("items").to_pylist()]
        order = np.lexsort((ids, side))
        ids, sets, n_left = ids[order], [sets[i] for i in order], int((side == 0).sum())
        if n_left == len(sets):
            links = group_links(sets, None, percent)
        else:
            links = group_links(sets[:n_left], sets[n_left:], percent) if n_left else []
        return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})
    return work


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """Send each set to the meeting places of its first items, in blocks that pair up."""
    first = sets.mapInArrow(_first_items(percent), "item long, doc_id long, spare long, lonely double")
    hubs = (first.groupBy("item").agg(F.min(F.struct("lonely", "doc_id")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").select("item", F.col("hub.doc_id").alias("hub")))
    led = first.join(hubs, "item").groupBy("doc_id", "hub").agg(F.count("*").alias("n"), F.max("spare").alias("spare"))
    fewest = F.sum("n").over(Window.partitionBy("doc_id").orderBy("n", "hub").rowsBetween(Window.unboundedPreceding, 0))
    member = checkpointed(led.withColumn("left_out", fewest).where("left_out > spare").select("hub", "doc_id"))
    blocks = member.groupBy("hub").agg(F.count("*").alias("n")).where("n > 1").select("hub", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (member.join(blocks, "hub").withColumn("own", own).withColumn("other", other)
            .select("hub", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    (F.col("own") > F.col("other")).cast("int").alias("side")))


def ngram_classes(documents: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Class of each document under 'shares at least ``percent`` % of word ``n``-grams'.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    runs without ASCII white space, with A-Z lower-cased. A text of fewer than ``n`` words
    is one item as a whole. Returns ``doc_id``, ``n_shingles`` (distinct n-grams) and
    ``component_id``, the smallest id that links reach. Null, empty and blank texts have 0
    n-grams and stand alone; rows with a null id are left out; an empty table gives none.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    folder = scratch_dir(spark, "ngram-join")
    docs.mapInArrow(_profile(n), "doc_id long, n_shingles long, sum_sign long, xor_sign long").write.parquet(f"{folder}/profile")
    profile = spark.read.parquet(f"{folder}/profile")
    rows, total = profile.agg(F.count("*"), F.sum("n_shingles")).first()
    total = total or 0

    items = docs.mapInArrow(_items(n, postings.bucket_count(total)), postings.PACKED)
    counted = postings.shared_items(items, _KEY_BYTES, False, _count_by_doc(16 + rows // PART_DOCUMENTS), "part long, docs binary, counts binary")
    shared = counted.groupBy("part").applyInArrow(_sum_by_doc, "doc_id long, shared long")
    near = checkpointed(profile.join(shared, "doc_id").where(F.col("shared") * 100 >= percent * F.col("n_shingles")))

    same = near.groupBy("n_shingles", "sum_sign", "xor_sign").agg(F.min("doc_id").alias("first_id"))
    copies = near.join(same, ["n_shingles", "sum_sign", "xor_sign"]).select("doc_id", "first_id", "shared")
    copies = checkpointed(copies)
    kinds = copies.where("doc_id = first_id").select("doc_id", "shared")
    docs.join(broadcast_if_small(kinds), "doc_id").mapInArrow(
        _sets(n), "doc_id long, shared long, items binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    links = (_groups(sets, percent).join(sets.select("doc_id", "items"), "doc_id")
             .groupBy("hub", "low", "high").applyInArrow(_meet(percent), "a long, b long"))
    found = components(links.union(copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))))
    return (profile.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
