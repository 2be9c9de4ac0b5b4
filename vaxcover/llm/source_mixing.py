"""Sample a corpus so that its tokens follow target shares by source, language and topic.

Tokens are summed for each combination of the three. Iterative proportional fitting then
scales the sums in turn until all three sets of shares hold at once, and each document is
kept with the probability that its combination was given. Topics are clusters of documents
by vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxcover.llm.embedding_dedup import codebook
from vaxcover.llm.wordhash import Words, chunks, words_of
from vaxcover.runtime import checkpointed, scratch_dir

#: Documents that say where the topics' centres start.
START_DOCUMENTS = 5_000

#: Centres that move less than this in a round over all documents are at rest.
AT_REST = 1e-4

TOPICS = 8

#: Sweeps after which the fit is given up as not converging.
MOST_SWEEPS = 100

_WIDTH = 64

#: Vectors are stored as whole numbers, in which 1 is this.
_ONE = 1 << 24


def vocabulary_vectors(words: Words) -> np.ndarray:
    """How often each text uses words of 64 hashed groups, on a log scale, with length one."""
    cell = words.text_of() * _WIDTH + (words.hashes % np.uint64(_WIDTH)).astype(np.int64)
    counts = np.log1p(np.bincount(cell, minlength=(len(words.first) - 1) * _WIDTH).reshape(-1, _WIDTH))
    return counts / np.maximum(np.linalg.norm(counts, axis=1), 1e-9)[:, None]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its words counted and its vector in whole multiples of 1 / ``_ONE``."""
    for _, texts, rows in chunks(batches):
        words = words_of(texts, fold_case=True)
        vectors = np.rint(vocabulary_vectors(words) * _ONE).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "source": rows.column("source"), "lang": rows.column("lang"),
                                          "n_tokens": np.diff(words.first), "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})


def _whole(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, _WIDTH)


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * (vectors / _ONE) @ centres.T).argmin(1)


def _sums(centres: np.ndarray):
    """Sum of the vectors nearest to each centre, followed by their number."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centres), _WIDTH + 1), np.int64)
        for batch in batches:
            vectors = _whole(batch.column("vector"))
            nearest = _nearest(vectors, centres)
            for k in range(len(centres)):
                own = vectors[nearest == k]
                total[k] += np.append(own.sum(0, dtype=np.int64), len(own))
        yield pa.RecordBatch.from_pydict({"total": pa.array([total.tobytes()], pa.binary())})
    return work


def topic_centres(rows: DataFrame, topics: int) -> np.ndarray:
    """Centres of clusters of the ``vector`` of all ``rows``, moved until they rest.

    A sample only says where they start. Sums of whole numbers are the same in any order,
    so the same documents give the same centres however they are stored.
    """
    some = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_DOCUMENTS)
    start = rows.join(F.broadcast(some), "doc_id", "left_semi").select("vector").limit(START_DOCUMENTS).toArrow()
    points = _whole(start.column("vector")) / _ONE
    if not len(points):
        return np.zeros((1, _WIDTH))
    centres = codebook(points[np.lexsort(points.T)], min(topics, len(points)))
    # one task for each core: a round is short, and each task returns a single row
    vectors = rows.select("vector").coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    moved = np.inf
    while moved > AT_REST:
        sums = vectors.mapInArrow(_sums(centres), "total binary").collect()
        total = sum(np.frombuffer(r.total, np.int64) for r in sums).reshape(-1, _WIDTH + 1)
        count = total[:, -1:]
        last, centres = centres, np.where(count > 0, total[:, :-1] / np.maximum(count, 1) / _ONE, centres)
        moved = np.linalg.norm(centres - last, axis=1).max()
    return centres


def with_topics(documents: DataFrame, topics: int = TOPICS) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens`` (words) of each document.

    The topics are fitted to all documents.
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "topic-vectors")
    documents.select("doc_id", "text", "source", "lang").mapInArrow(
        _vectors, "doc_id long, source string, lang string, n_tokens long, vector binary").write.parquet(folder)
    rows = spark.read.parquet(folder)
    centres = topic_centres(rows, topics)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = _nearest(_whole(batch.column("vector")), centres).astype(np.int32)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("doc_id", "source", "lang")} | {"topic": topic, "n_tokens": batch.column("n_tokens")})

    return rows.mapInArrow(work, "doc_id long, source string, lang string, topic int, n_tokens long")


def fitted_rates(cells: DataFrame, targets: dict[str, float | dict], most: float) -> DataFrame:
    """Scale the ``tokens`` of ``cells`` to the target shares of each column.

    A target is a dictionary from values to relative weights, in which values that are
    missing get none, or an exponent: a value's share then is its own share to that power,
    which lifts the small ones if it is below 1. Adds ``rate``, the factor by which a cell's
    tokens change, never above ``most``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    everything = Window.partitionBy()
    for column, target in targets.items():
        own = cells.groupBy(column).agg(F.sum("tokens").alias("own"))
        if isinstance(target, dict):
            pairs = [F.lit(x) for pair in target.items() for x in pair]
            wish = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(column)), F.lit(0.0))
        else:
            wish = F.pow(F.col("own") / max(total, 1), F.lit(target))
        # one row for each value of the column
        shares = own.withColumn("wish", wish).select(F.col(column), (F.try_divide("wish", F.sum("wish").over(everything)) * total).alias(f"want_{column}"))
        cells = cells.join(shares, column)
    cells = checkpointed(cells.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(MOST_SWEEPS):
        swept = cells.withColumn("last", F.col("weight"))
        for column in targets:
            now = F.sum("weight").over(Window.partitionBy(column))
            scaled = F.col("weight") * F.coalesce(F.try_divide(f"want_{column}", now), F.lit(0.0))
            swept = swept.withColumn("weight", F.least(scaled, most * F.col("tokens")))
        cells = checkpointed(swept)
        if (cells.agg(F.sum(F.abs(F.col("weight") - F.col("last")))).first()[0] or 0) <= 1e-3 * total:
            return cells.withColumn("rate", F.coalesce(F.try_divide("weight", "tokens"), F.lit(1.0)))
    raise RuntimeError(f"the target shares can't be met together: no fit after {MOST_SWEEPS} sweeps")


def mixed_sample(documents: DataFrame, targets: dict[str, float | dict] | None = None, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Sample documents so that their tokens follow target shares by source, language and topic.

    ``documents`` needs ``doc_id`` (long), ``text``, ``source`` and ``lang``; other columns
    are ignored. ``targets`` are those of ``fitted_rates``; by default each share is lifted
    by the power 0.7. ``most`` is how far a combination's share may grow. The combination
    that grows most is kept whole, so no more is dropped than the shares need. Returns
    ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability`` and
    ``sampled``, one row for each document. The same ``seed`` keeps the same documents. Null sources and languages count as empty strings,
    null texts have no tokens, rows with a null id are left out, and an empty table gives
    none.
    """
    spark = documents.sparkSession
    columns = ["source", "lang", "topic"]
    folder = scratch_dir(spark, "mixing")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(F.coalesce(c, F.lit("")).alias(c) for c in columns[:2]))
    with_topics(docs.where("doc_id is not null")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    rates = fitted_rates(rows.groupBy(columns).agg(F.sum("n_tokens").alias("tokens")), targets or dict.fromkeys(columns, 0.7), most)
    highest = rates.where("tokens > 0").agg(F.max("rate")).first()[0] or 1.0
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    return (rows.join(rates.select(*columns, F.least(F.col("rate") / highest, F.lit(1.0)).alias("probability")), columns)
            .select("doc_id", *columns, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled")))
