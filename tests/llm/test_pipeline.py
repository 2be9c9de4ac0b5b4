"""The corpus pipeline on a few documents, all made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from vaxcover.llm.sharding import shard_by_bytes
from vaxcover.llm.substring_dedup import without_repeats

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept_text string, component_id int"


def prose(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(1), f"{tmp_path_factory.mktemp('corpus')}"
    passage, first = " ".join(prose(rng, 60)), " ".join(prose(rng, 80))
    texts = {0: first, 1: first + " more", 2: f"{' '.join(prose(rng, 70))}\n{passage}", 3: f"{' '.join(prose(rng, 40))}\n\n{passage}\n{' '.join(prose(rng, 20))}\tend",
             4: None, 5: "", 6: "too short", 7: passage, 8: "same words again " * 50}
    rows = [(i, t, "en" if i % 2 else None, "s", None, "x", 7) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[2]], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def test_each_stage_takes_effect_and_keeps_the_rest(spark, tables):
    folder, texts, passage = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    # bad and empty documents go, then the near copy, then the one that is a passage of an earlier one
    assert kept == [[0, 1, 2, 2, 3, 7], [0, 2, 2, 3, 7], [0, 2, 2, 3]]
    found = {r.doc_id: r for r in docs.collect()}
    assert found[3].text == texts[3].replace(f"\n\n{passage}\n", "\n\n") and found[3].n_chars == len(found[3].text)
    assert found[0].text == texts[0] and found[0].kept_text == "x"


def test_the_whole_run_and_empty_tables(spark, tables):
    folder, *_ = tables
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= {0, 2, 3}
    nothing = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0


def test_white_space_around_cuts(spark):
    rng = random.Random(3)
    passage = prose(rng, 13)
    texts = [" ".join(passage), "  a\r\n" + "\t".join(passage) + "  b\n", "é\n\n" + " ".join(passage), " ".join(passage) + "\n"]
    data = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.kept_text for r in without_repeats(data, keep_space=True).collect()}
    assert found == {0: texts[0], 1: "  a\r\nb\n", 2: "é\n\n", 3: ""}


def test_equal_texts_share_a_shard(spark):
    rows = [(i, "x" * (i * 37 % 900) + str(i), f"l{i % 3}", None) for i in range(4000)] + [(5000 + i, "copy " * 100, f"l{i % 3}", "s") for i in range(40)]
    found = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 7).toPandas()
    assert found[found.doc_id >= 5000].shard.nunique() == 1
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() < 1.1 * sizes.min()
