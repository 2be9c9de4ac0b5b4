"""Merkle trees over the rows of a table, with a proof of membership for every row.

Rows are hashed where they lie and dealt, in order, into blocks of equal size. Each block
builds its own subtree. The upper levels come from a butterfly exchange: in every round,
aligned groups of ``fanout`` blocks swap the roots of the subtrees they know, and each block
hashes the common parent for itself. After the last round every block has the root of the
tree and the upper part of its rows' proofs, so nothing is sent down the tree again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaxcover.runtime import checkpointed, scratch_dir

#: Levels of the tree within a block: with two nodes in a run, 4,096 rows.
BLOCK_LEVELS = 12

#: Rounds of the exchange that are planned together before their result is stored.
ROUNDS_PLANNED = 8

#: Hexadecimal digits of a node.
DIGITS = 64


def leaf_hash(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parents(nodes: list[str], fanout: int) -> list[str]:
    """The level above ``nodes``: each run of ``fanout`` nodes, the last one maybe shorter, hashed."""
    return [sha256("".join(nodes[i:i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]


def subtree(leaves: list[str], size: int, fanout: int, levels: int) -> list[list[str]]:
    """Levels of the subtree over one block of a tree that has ``size`` leaves, from the leaves up."""
    found = [leaves]
    while size > 1 and len(found) <= levels:
        found.append(parents(found[-1], fanout))
        size = -(-size // fanout)
    return found


def folded(leaf: str, siblings: str, places: list[tuple[int, int]], fanout: int) -> str:
    """The root that ``leaf`` and the ``siblings`` on its way up give.

    ``places`` has, for each tree on the way, the leaf's index and the number of leaves.
    """
    node, at = leaf, 0
    for index, size in places:
        while size > 1:
            before = index % fanout
            others = min(fanout, size - index + before) - 1
            split, end = at + before * DIGITS, at + others * DIGITS
            node = sha256((siblings[at:split] + node + siblings[split:end]).encode()).hexdigest()
            index, size, at = index // fanout, -(-size // fanout), end
    return node


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: each row's number, from 0, in the order of some columns.

    Rows are dealt by ranges and stored, so the numbers stay when a task is run again. A row's
    number is its place in its range after the rows of all earlier ranges.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "numbered")
    order = [F.col(c).asc_nulls_first() for c in order]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_place", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)})
    # one row for each range
    before = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    return placed.join(before, "_range").withColumn(name, F.col("_before") + F.col("_place")).drop("_range", "_place", "_before")


def exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """Swap roots between the nodes of each tree until all know the tree's root.

    ``nodes`` has ``tree``, ``index`` (from 0), ``size`` (nodes of that tree) and ``node``.
    Returns them with ``node`` the tree's root and ``siblings``: the other nodes of each run
    on the way there. A round pairs nodes that differ in one digit of their index only, so no
    group has more than ``fanout`` rows. Where the last subtree is too small to give every
    node a partner, its nodes take turns in standing in.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    state, width, done = nodes.withColumn("siblings", F.lit("")), 1, 0
    while width < largest:
        subtree_no = F.floor(F.col("index") / width)
        last = F.floor((F.col("size") - 1) / width)
        filled = F.col("size") - last * width
        low = F.col("index") % width
        stands_in = (subtree_no == last) & (last % fanout > 0) & (filled < width)
        turns = F.when(stands_in, F.sequence(low, F.lit(width - 1).cast("long"), filled)).otherwise(F.array(low))
        dealt = state.withColumns({"_run": F.floor(subtree_no / fanout), "_nth": subtree_no % fanout, "_own": low, "_partner": F.explode(turns)})
        group = Window.partitionBy("tree", "_run", "_partner")
        met = dealt.withColumn("_met", F.sort_array(F.collect_list(F.struct("_nth", "node")).over(group))).where("_own = _partner")
        others = F.array_join(F.filter("_met", lambda x: x["_nth"] != F.col("_nth"))["node"], "")
        going = F.col("size") > width
        state = met.select("tree", "index", "size", F.when(going, F.sha2(F.array_join(F.col("_met")["node"], ""), 256)).otherwise(F.col("node")).alias("node"),
                           F.when(going, F.concat("siblings", others)).otherwise(F.col("siblings")).alias("siblings"))
        width, done = width * fanout, done + 1
        if done % ROUNDS_PLANNED == 0:
            state = checkpointed(state)
    return state


#: Columns that ``merkle_proofs`` adds.
PROOF_COLUMNS = "subroot string, root string, siblings string, leaf_index long, leaf_count long, tree_index long, tree_count long"


def merkle_proofs(rows: DataFrame, tree: str, order: str, fanout: int = 2, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build a tree for each value of column ``tree``, one over their roots, and every row's proof.

    ``rows`` needs those columns and ``leaf`` (see ``leaf_hash``). Leaves ascend by ``order``,
    and the trees by the value of ``tree``, nulls first in both. While several nodes are left,
    each run of ``fanout`` becomes their parent; the last run may be shorter, even one node.
    Rows equal in ``order`` are ordered by their hash; repeated rows are leaves of their own.
    An empty table gives no rows. Returns all columns of ``rows`` with

    * ``subroot`` and ``root``: the root of the row's tree and that of all trees;
    * ``siblings``: the other nodes of each run from the leaf to the root, left to right;
    * ``leaf_index``, ``leaf_count``, ``tree_index``, ``tree_count``: the leaf's place in its
      tree and the tree's place among the others, which ``folded_roots`` needs.

    Columns of ``rows`` that already have these names are left out.
    """
    added = StructType.fromDDL(PROOF_COLUMNS)
    given = F.struct(*[f"`{c}`" for c in rows.columns if c not in added.names]).alias("row")
    leaves = rows.select(given, F.col(tree).alias("value"), F.col(order).alias("order"), "leaf")
    leaves = numbered(leaves, ["value", "order", "leaf"], "number").drop("order")
    trees = leaves.groupBy("value").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("leaf_count"))
    trees = numbered(trees, ["first"], "tree").withColumnRenamed("value", "of")
    block = fanout ** block_levels
    leaves = leaves.join(trees, leaves["value"].eqNullSafe(trees["of"])).withColumn("leaf_index", F.col("number") - F.col("first")).select(
        "row", "leaf", "tree", F.floor(F.col("leaf_index") / block).alias("index"), "leaf_index", "leaf_count")

    def block_root(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("leaf_index")
        size = table.column("leaf_count")[0].as_py()
        top = subtree(table.column("leaf").to_pylist(), size, fanout, block_levels)[-1]
        return pa.table({"tree": [key[0].as_py()], "index": [key[1].as_py()], "size": [-(-size // block)], "node": top})

    roots = leaves.drop("row").groupBy("tree", "index").applyInArrow(block_root, "tree long, index long, size long, node string")
    upper = checkpointed(exchanged(checkpointed(roots), fanout))
    tops = upper.where("index = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("index"), F.lit(trees.count()).alias("size"), "node")
    tops = exchanged(tops, fanout).select(F.col("index").alias("tree"), F.col("node").alias("root"), F.col("siblings").alias("last"), F.col("size").alias("tree_count"))
    upper = upper.join(tops, "tree").select("tree", "index", F.col("node").alias("subroot"), "root", F.concat("siblings", "last").alias("siblings"), "tree_count")

    def proofs(left: pa.Table, right: pa.Table) -> pa.Table:
        left, above = left.sort_by("leaf_index"), right.to_pylist()[0]
        levels = subtree(left.column("leaf").to_pylist(), left.column("leaf_count")[0].as_py(), fanout, block_levels)
        siblings = []
        for i in range(left.num_rows):
            way = []
            for level in levels[:-1]:
                head = i - i % fanout
                way += level[head:i] + level[i + 1:head + fanout]
                i //= fanout
            siblings.append("".join(way) + above["siblings"])
        same = {c: pa.repeat(above[c], left.num_rows) for c in ("subroot", "root", "tree_count")}
        found = same | {"row": left.column("row"), "siblings": pa.array(siblings, pa.string()), "tree_index": left.column("tree")}
        return pa.table({c: found[c] if c in found else left.column(c) for c in schema.names})

    schema = StructType([leaves.schema["row"], *added])
    return leaves.groupBy("tree", "index").cogroup(upper.groupBy("tree", "index")).applyInArrow(proofs, schema).select("row.*", *added.names)


def folded_roots(proofs: DataFrame, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Add ``folded_root``: what the hash in column ``leaf`` and the row's stored proof give.

    It equals ``root`` only if the row is what it was when the proof was made. A null hash
    gives null.
    """
    @F.arrow_udf("string")
    def fold(leaves: pa.Array, siblings: pa.Array, *places: pa.Array) -> pa.Array:
        rows = zip(leaves.to_pylist(), siblings.to_pylist(), *[p.to_pylist() for p in places], strict=True)
        return pa.array([node and folded(node, way, [(i, n), (j, m)], fanout) for node, way, i, n, j, m in rows], pa.string())

    return proofs.withColumn("folded_root", fold(leaf, "siblings", "leaf_index", "leaf_count", "tree_index", "tree_count"))
