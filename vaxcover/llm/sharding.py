"""Shards of near-equal bytes, cut as a k-d tree over document metadata.

Documents that are alike in language, source and length land together. The tree splits a set
of documents at the weighted median of its widest dimension until each leaf has its share of
the bytes. A median comes from a few histograms, each over the one bin of the last that
holds it, so no task sorts or gathers the documents. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.runtime import broadcast_if_small, scratch_dir

AXES = ("language", "source", "length")

#: Bits of a place on an axis, of a text's hash and of a document's hash in a sort key. A key
#: is read in digits of 12 bits: one for the place, two for the text, two for the document.
_DIGIT = 12
_DIGITS = 5

#: Rows numbered in one task, about.
CHUNK_ROWS = 50_000

#: Bytes stored with each document besides its text.
ROW_BYTES = 16


def _narrow(documents: DataFrame) -> DataFrame:
    """Size, checksum and sort keys of each document, without its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                            F.xxhash64(text).alias("mark"), F.xxhash64("lang").alias("language"), F.xxhash64("source").alias("source"))
    # equal texts share the place of the first of them, so that they stay together
    same = ["mark", "text_crc32", "size"]
    places = rows.groupBy(same).agg(F.min(F.struct("doc_id", "language", "source")).alias("first"))
    spots = {"language": F.pmod("first.language", F.lit(1 << _DIGIT)), "source": F.pmod("first.source", F.lit(1 << _DIGIT)),
             "length": F.least(F.floor(100 * F.log2("size")), F.lit((1 << _DIGIT) - 1)).cast("long")}
    tail = F.shiftleft(F.pmod("mark", F.lit(1 << 2 * _DIGIT)), 2 * _DIGIT) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 2 * _DIGIT))
    return (rows.drop("language", "source").join(places, same)
            .select("doc_id", "size", "text_crc32", *((F.shiftleft(spots[a], 4 * _DIGIT) + tail).alias(a) for a in AXES)))


def _by_shard(values: dict[int, Column | int | float]) -> Column:
    """A value for each shard, null for the others."""
    return F.coalesce(*(F.when(F.col("shard") == shard, value) for shard, value in values.items()))


def _medians(rows: DataFrame, axis: dict[int, str], target: dict[int, float], leaf: float) -> dict[int, int]:
    """The key at which each shard is cut so that ``target`` bytes lie below it.

    Equal texts are parted only if together they weigh more than a tenth of that, so that
    the shares of the leaves below stay near equal.
    """
    rows = rows.withColumn("key", _by_shard({s: F.col(a) for s, a in axis.items()}))
    open_, below, prefix, cuts = set(axis), dict.fromkeys(axis, 0), dict.fromkeys(axis, 0), {}
    for level in range(_DIGITS):
        shift = (_DIGITS - 1 - level) * _DIGIT
        inside = F.shiftright("key", shift + _DIGIT) == _by_shard({s: F.lit(prefix[s]).cast("long") for s in open_})
        bins = (rows.where(inside).groupBy("shard", F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("weight"))
                .withColumn("upto", F.sum("weight").over(Window.partitionBy("shard").orderBy("bin"))))
        wanted = _by_shard({s: F.lit(float(target[s] - below[s])) for s in open_})
        met = bins.groupBy("shard").agg(F.min_by(F.struct("bin", "weight", "upto"), F.when(F.col("upto") >= wanted, F.col("bin"))).alias("b"))
        for shard, (bin_, weight, upto) in met.collect():  # one row for each shard
            upto += below[shard]
            if level == _DIGITS - 1 or weight <= (0.1 * target[shard] if level >= 2 else 0.002 * leaf):
                nearer = upto - target[shard] < target[shard] - (upto - weight)
                cuts[shard] = (bin_ + nearer) << shift
                open_.discard(shard)
            else:
                prefix[shard], below[shard] = bin_, upto - weight
        if not open_:
            break
    return cuts


def _leaf(tree: dict[tuple[int, int], tuple[str, int]], first: int, shards: int) -> Column:
    """The shard that the cuts made so far lead to, of ``shards`` beginning at ``first``."""
    if (first, shards) not in tree:
        return F.lit(first)
    axis, cut = tree[first, shards]
    half = shards // 2
    return F.when(F.col(axis) < cut, _leaf(tree, first, half)).otherwise(_leaf(tree, first + half, shards - half))


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, in chunks that fit a task."""
    largest = rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(-(-largest // CHUNK_ROWS) or 1)))
    sizes = rows.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = sizes.select("shard", "chunk", (F.sum("n").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id")) - 1
    return rows.join(broadcast_if_small(before), ["shard", "chunk"]).withColumn("slot", F.col("before") + inside)


def shard_by_bytes(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Assign every document to one of ``shards`` shards of near-equal bytes.

    ``documents`` needs ``doc_id`` (long), ``text``, ``lang`` and ``source``; other columns
    are ignored. Returns ``doc_id``, ``size`` (bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot`` (place in the shard, from 0 without a gap). Null texts are empty,
    and nulls in other columns are values of their own. Equal texts share a shard unless
    there are too many of them. With few documents some shards may be empty; an empty table
    gives none.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "sharding")
    _narrow(documents).write.parquet(folder)
    stored = spark.read.parquet(folder)
    rows = stored.withColumn("shard", F.lit(0))
    leaves = {0: shards}  # shards still to be cut from each shard
    tree = {}  # the cut of each set of documents: its axis and key
    while any(n > 1 for n in leaves.values()):
        parts = {s: n for s, n in leaves.items() if n > 1}
        spread = [F.max(F.shiftright(a, 4 * _DIGIT)) - F.min(F.shiftright(a, 4 * _DIGIT)) for a in AXES]
        state = {r[0]: r for r in rows.where(F.col("shard").isin(list(parts))).groupBy("shard")
                 .agg(F.sum("size"), *spread).collect()}  # one row for each shard
        if not state:
            break
        axis = {s: max(zip(r[2:], AXES, strict=True))[1] for s, r in state.items()}
        target = {s: r[1] * (parts[s] // 2) / parts[s] for s, r in state.items()}
        leaf = min(r[1] / parts[s] for s, r in state.items())
        cuts = _medians(rows, axis, target, leaf)
        tree |= {(s, parts[s]): (axis[s], cut) for s, cut in cuts.items()}
        rows = stored.withColumn("shard", _leaf(tree, 0, shards))
        leaves = {s: n for s, n in leaves.items() if n == 1} | {
            k: n for s, m in parts.items() for k, n in ((s, m // 2), (s + m // 2, m - m // 2))}
    return _numbered(rows).select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
