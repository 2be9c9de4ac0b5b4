"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own, and the product of the two is a grid of
cells. A vector lives in the cell of its nearest codewords and looks for neighbours in the
cells nearest to it, in the order of the multi-sequence traversal: by the sum of both
halves' distances. How many cells it visits follows from the recall asked for, measured on
neighbours at exactly the threshold. Every pair that meets is then checked in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxcover.llm.components import components
from vaxcover.runtime import checkpointed

#: Vectors that the codebooks are fitted to, and on which the number of visits is set.
SAMPLE_VECTORS = 20_000

#: Lengths of vectors, those of the largest labels first, that get codebooks of their own.
LENGTHS = 10

#: Vectors of one label in a cell, about.
CELL_VECTORS = 1_000

#: Vectors that live in a cell and are compared in one task; more are cut into blocks.
BLOCK_VECTORS = 4_096


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``size`` clusters of the points."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        count = np.bincount(nearest, minlength=size)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def nearest_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], visits: int) -> np.ndarray:
    """The ``visits`` nearest cells of each unit vector, nearest first.

    A cell at ranks i and j of the two halves has (i + 1)(j + 1) - 1 cells before it, so
    only cells where that product is at most ``visits`` can come up.
    """
    size, half = len(books[0]), vectors.shape[1] // 2
    first, second = _distances(vectors[:, :half], books[0]), _distances(vectors[:, half:], books[1])
    left, right = first.argsort(1), second.argsort(1)
    ranks = np.array([(i, j) for i in range(size) for j in range(size) if (i + 1) * (j + 1) <= visits])
    a, b = left[:, ranks[:, 0]], right[:, ranks[:, 1]]
    total = np.take_along_axis(first, a, 1) + np.take_along_axis(second, b, 1)
    order = total.argsort(1, kind="stable")[:, :visits]
    return np.take_along_axis(a * size + b, order, 1).astype(np.int32)


def visits_for_recall(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """Cells to visit so that this share of neighbours at exactly ``cosine`` is found."""
    random = np.random.default_rng(0)
    some = sample[:2_000]
    aside = random.standard_normal(some.shape)
    aside -= (aside * some).sum(1)[:, None] * some
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    near = cosine * some + np.sqrt(1 - cosine ** 2) * aside
    half = some.shape[1] // 2
    first, second = _distances(some[:, :half], books[0]), _distances(some[:, half:], books[1])
    left, right = np.divmod(nearest_cells(near, books, 1)[:, 0], len(books[0]))
    row = np.arange(len(some))
    home = first[row, left] + second[row, right]
    # cells nearer than the neighbour's home, counted for each centre of the first half
    second.sort(axis=1)
    place = [np.searchsorted(s, h - f).sum() for f, s, h in zip(first, second, home, strict=True)]
    return min(len(books[0]) ** 2, int(np.quantile(place, recall, method="higher")) + 1)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of length one, in double precision."""
    rows = np.array(column.to_pylist(), np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(1, initial=0)[:, None]
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def same_lengths(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, vectors of each length apart."""
    lengths = pa.compute.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield batch.filter(pa.array(lengths == length))


def fitted_grid(sample: np.ndarray, largest: int, cosine: float, recall: float) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Codebooks for the two halves of vectors, and how many cells to visit; ``largest`` is the
    number of vectors of the most frequent label."""
    size, half = int(min(len(sample), 1_000, max(2, np.sqrt(largest / CELL_VECTORS)))), sample.shape[1] // 2
    books = codebook(sample[:, :half], size), codebook(sample[:, half:], size)
    return books, visits_for_recall(sample, books, cosine, recall)


def _place(grids: dict[int, tuple[tuple[np.ndarray, np.ndarray], int]]):
    """A row for each cell that a vector visits; the first is its home.

    ``grids`` has the codebooks and the number of visits for each length of vectors. Vectors
    of other lengths share one cell.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in same_lengths(whole)):
            vectors = unit_vectors(batch.column("embedding"))
            grid = grids.get(vectors.shape[1])
            cells = nearest_cells(vectors, *grid) if grid else np.zeros((len(vectors), 1), np.int32)
            row = np.repeat(np.arange(len(cells)), cells.shape[1])
            take = pa.array(row)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(take), "label": batch.column("label").take(take),
                "copies": batch.column("copies").take(take), "cell": cells.ravel(), "home": cells[row, 0],
                "visits": pa.array([c.tobytes() for c in cells], pa.binary()).take(take),
                "vector": pa.array([v.tobytes() for v in vectors], pa.binary()).take(take)})
    return work


def _compare(cosine: float):
    """Links between the vectors that live in a cell and all that visit it.

    Returns counts (``a`` has ``n`` more links) and connections (``a`` with ``b``).
    """
    def work(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        stays = table.column("stays").to_numpy(zero_copy_only=False)
        if stays.all() or not stays.any():
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        copies, home = table.column("copies").to_numpy(), table.column("home").to_numpy()
        vectors = np.stack([np.frombuffer(v) for v in table.column("vector").to_pylist()])
        visits = np.stack([np.frombuffer(v, np.int32) for v in table.column("visits").to_pylist()])
        here, guests = np.flatnonzero(stays), np.flatnonzero(~stays)
        links, joined = np.zeros(len(ids), np.int64), []
        for low in range(0, len(guests), 512):
            some = guests[low:low + 512]
            guest, host = np.nonzero(vectors[some] @ vectors[here].T >= cosine)
            guest, host = some[guest], here[host]
            other = ids[guest] != ids[host]
            guest, host = guest[other], host[other]
            np.add.at(links, guest, copies[host])
            # a host that doesn't visit the guest's home won't find it from its own side
            unseen = np.ones(len(host), bool)
            for k in range(visits.shape[1]):
                unseen &= visits[host, k] != home[guest]
            np.add.at(links, host[unseen], copies[guest[unseen]])
            # connect a guest to its first host, and that host to the guest's others
            begins = np.append(True, guest[1:] != guest[:-1])[:len(guest)]
            first = host[begins][np.cumsum(begins) - 1] if len(host) else host
            joined.append(np.unique(np.stack([np.append(ids[guest[begins]], ids[first]), np.append(ids[host[begins]], ids[host])], 1), axis=0))
        pairs = np.unique(np.concatenate(joined), axis=0)
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        some = np.flatnonzero(links)
        return pa.table({"a": np.append(ids[some], pairs[:, 0]), "b": pa.array([None] * len(some) + pairs[:, 1].tolist(), pa.int64()),
                         "n": np.append(links[some], np.zeros(len(pairs), np.int64))})
    return work


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.93, recall: float = 0.99) -> DataFrame:
    """Groups of vectors with the same label that links of at least ``cosine`` connect.

    ``embeddings`` needs ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``;
    other columns are ignored. Returns ``vec_id``, ``n_links`` (vectors linked directly),
    ``component_id`` (smallest id that links reach) and ``kept`` (whether that is itself).
    No link is below ``cosine``; ``recall`` is the least share of true links to look for.
    Vectors of different lengths are never compared. Vectors without a label, and those that
    are null, zero or hold null or non-finite values, link with nothing. Rows with a null id
    are left out.
    Equal vectors are one while searching, and count as many. An empty table gives none.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                                F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    sound = vectors.where("label is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) "
                          "and exists(embedding, x -> x <> 0)")
    sound = sound.withColumn("label", F.concat_ws(":", F.size("embedding"), "label"))

    same = ["label", "mark", "check"]
    marked = sound.withColumns({"mark": F.xxhash64("embedding"), "check": F.xxhash64(F.lit(1), "embedding")})
    groups = checkpointed(marked.groupBy(same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    single = sound.join(groups.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id").dropDuplicates(["vec_id"])

    width = F.substring_index("label", ":", 1).cast("int")
    sizes = groups.groupBy("label").count().groupBy(width.alias("width")).agg(F.max("count").alias("largest")).orderBy(F.desc("largest"), "width").limit(LENGTHS)
    grids = {}
    for length, largest in sizes.where(F.col("width") > 1).collect():
        sample = single.where(F.size("embedding") == length).select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).toArrow()
        grids[length] = fitted_grid(unit_vectors(sample.column(0)), largest, cosine, recall)

    placed = single.mapInArrow(_place(grids), "vec_id long, label string, copies long, cell int, home int, visits binary, vector binary")
    counts = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK_VECTORS).cast("int").alias("blocks"),
        F.ceil(F.count("*") / (4 * BLOCK_VECTORS)).cast("int").alias("turns")).where("blocks > 0")
    placed = placed.join(counts, ["label", "cell"])
    block, turn = (F.pmod(F.xxhash64("vec_id"), F.col(c)).cast("int") for c in ("blocks", "turns"))
    every = {c: F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("blocks", "turns")}
    guests = placed.withColumn("turn", turn).withColumn("block", every["blocks"]).withColumn("stays", F.lit(False))
    hosts = placed.where("home = cell").withColumn("block", block).withColumn("turn", every["turns"]).withColumn("stays", F.lit(True))
    found = checkpointed(guests.unionByName(hosts).groupBy("label", "cell", "block", "turn").applyInArrow(
        _compare(cosine), "a long, b long, n long"))

    links = found.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    parts = components(found.where("b is not null").select("a", "b")).select(F.col("node").alias("first_id"), "component")
    ids = marked.select("vec_id", *same).join(groups, same).join(links, "first_id", "left").join(parts, "first_id", "left")
    linked = ids.select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "first_id").alias("component_id")).dropDuplicates(["vec_id"])
    whole = vectors.select("vec_id").join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return whole.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        (component == F.col("vec_id")).alias("kept"))
