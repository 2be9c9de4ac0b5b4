"""Merkle proofs against a tree built in plain Python. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vaxcover.llm.merkle import folded_roots, leaf_hash, merkle_proofs

ROWS = "doc_id long, lang string, text string, root int, row string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root over ``leaves`` and the siblings of each."""
    ways, level, at = ["" for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for k, i in enumerate(at):
            run = range(i - i % fanout, min(i - i % fanout + fanout, len(level)))
            ways[k] += "".join(level[j] for j in run if j != i)
            at[k] = i // fanout
        level = [digest("".join(level[i:i + fanout])) for i in range(0, len(level), fanout)]
    return level[0], ways


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (2, 12), (3, 1)])
def test_proofs_equal_a_plain_tree(spark, fanout, levels):
    sizes = {None: 1, "": 3, "a": 23, "ab": 16, "é": 2}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(1000 - 7 * i, lang, f"text {i}" if i % 5 else None, i, "x") for i, lang in enumerate(langs)]
    data = spark.createDataFrame(rows, ROWS).withColumn("leaf", leaf_hash("doc_id", "lang", "text"))
    found = {r.doc_id: r for r in folded_roots(merkle_proofs(data, "lang", "doc_id", fanout, levels), fanout=fanout).collect()}
    assert len(found) == len(rows)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = []
    for lang in sizes:
        own = sorted((i, digest(field(i) + field(la) + field(t))) for i, la, t, *_ in rows if la == lang)
        trees.append(([i for i, _ in own], *plain_tree([h for _, h in own], fanout)))
    root, tops = plain_tree([t[1] for t in trees], fanout)
    for (ids, subroot, ways), top in zip(trees, tops, strict=True):
        for i, way in zip(ids, ways, strict=True):
            assert (found[i].subroot, found[i].root, found[i].siblings) == (subroot, root, way + top)
            assert found[i].folded_root == root and found[i].row == "x"


def test_a_changed_row_is_noticed(spark):
    data = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), leaf_hash("id").alias("leaf"), leaf_hash(F.col("id") + (F.col("id") % 9 == 0).cast("int")).alias("now"))
    found = folded_roots(merkle_proofs(data, "lang", "doc_id", block_levels=2), "now")
    assert {r.doc_id for r in found.where("folded_root <> root").collect()} == {0, 9, 18, 27, 36}


def test_repeated_rows_null_ids_and_no_rows(spark):
    data = spark.createDataFrame([(None, "b"), (5, "b"), (5, "b"), (5, None)], "doc_id long, lang string").withColumn("leaf", leaf_hash("doc_id", "lang"))
    found = folded_roots(merkle_proofs(data, "lang", "doc_id"))
    assert found.count() == found.where("folded_root = root").count() == 4
    assert merkle_proofs(data.limit(0), "lang", "doc_id").count() == 0
    alone = merkle_proofs(data.limit(1), "lang", "doc_id").first()
    assert alone.root == alone.subroot == alone.leaf and alone.siblings == ""
