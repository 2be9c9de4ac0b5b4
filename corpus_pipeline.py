"""Turn raw documents into token ids for training, in five stages.

Each stage works on all that the one before it kept, and its result is written as Parquet
and read again, so a stopped run loses one stage at most. All stages but the last return
the columns of ``documents``, whichever it has besides ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``.

In every stage null texts count as empty ones and nulls in other columns stay. Rows without a
``doc_id`` can't be told apart and are left out by the first stage. Repeated rows are kept or
dropped together, as all rows of an id are. An empty table gives an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.llm.bpe import encode_texts
from vaxcover.llm.ngram_join import ngram_classes
from vaxcover.llm.quality_rules import quality_verdicts
from vaxcover.llm.source_mixing import mixed_sample
from vaxcover.llm.substring_dedup import without_repeats
from vaxcover.runtime import read_table, scratch_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, those without text among them."""
    verdicts = quality_verdicts(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies. One without words is a group of its own."""
    return docs.join(ngram_classes(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left.

    What stays keeps its line breaks and other white space. Texts without such passages stay
    as they are, null and empty ones too.
    """
    cut = without_repeats(docs, keep_space=True).where("n_removed > 0").select("doc_id", "kept_text").dropDuplicates(["doc_id"]).alias("cut")
    left = F.col("cut.kept_text")
    changed = {"text": F.coalesce(left, "docs.text"), "n_chars": F.coalesce(F.length(left), "docs.n_chars")}
    columns = [changed.get(c, F.col(f"docs.`{c}`")).alias(c) for c in docs.columns]
    both = docs.alias("docs").join(cut, F.col("docs.doc_id") == F.col("cut.doc_id"), "left")
    return both.where(left.isNull() | (left != "")).select(columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics. Unknown
    sources and languages are values of their own."""
    return docs.join(mixed_sample(docs).where("sampled").select("doc_id"), "doc_id", "left_semi")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with the byte-level vocabulary: ``doc_id``, ``n_tokens`` and
    ``token_ids``. Null and empty texts have no tokens."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate documents", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("source mixing", mixed_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    folder = scratch_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
