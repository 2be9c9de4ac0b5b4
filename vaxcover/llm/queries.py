"""One job per corpus operator: it reads the tables of a folder, applies the operator with
production settings to every row and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxcover.llm import bpe, token_store
from vaxcover.llm.embedding_dedup import near_duplicate_vectors
from vaxcover.llm.html_text import page_texts
from vaxcover.llm.language_id import word_languages
from vaxcover.llm.ngram_join import ngram_classes
from vaxcover.llm.quality_rules import quality_verdicts
from vaxcover.llm.sharding import shard_by_bytes
from vaxcover.llm.source_mixing import mixed_sample
from vaxcover.llm.substring_dedup import without_repeats
from vaxcover.llm.toxicity import toxicity_scores
from vaxcover.runtime import read_table, scratch_dir

#: The id that ends each document in the token files.
END_ID = 2


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group embeddings of one label whose cosine is 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics have a larger share of the tokens."""
    return mixed_sample(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and decide by rules proven on labelled ones whether to keep it."""
    return quality_verdicts(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the article of every web page."""
    return page_texts(read_table(spark, root, "pages"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 40 shards of near-equal bytes."""
    found = shard_by_bytes(read_table(spark, root, "documents"), 40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def orc_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token ids in ORC files, then say from the files where each document lies."""
    path = scratch_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), _vocabulary("word_bpe_49k.json"), END_ID, path)
    return token_store.token_index(token_store.read_tokens(spark, path))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again, with digests of the ids and of the text."""
    path = _vocabulary("byte_bpe_50k.json")
    coded = bpe.decode_ids(bpe.encode_texts(read_table(spark, root, "documents"), path), path)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity by a network trained on the labelled ones."""
    return toxicity_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def ngram_similarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share three quarters of their word 5-grams."""
    return ngram_classes(read_table(spark, root, "documents"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has, with a digest of what is left."""
    found = without_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Tell every document's language by a model that learned from three in four of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = word_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
