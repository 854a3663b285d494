"""Corpus jobs: each applies one operator to a whole table of ``data_dir``.

Every job takes (spark, data_dir), where data_dir holds ``<table>.parquet``.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.llm.byte_bpe import encoded_and_decoded
from domus.llm.centroids import cluster_vectors
from domus.llm.near_duplicates import labelled_components, near_duplicates
from domus.llm.packing import pack_documents
from domus.llm.pseudonyms import pseudonymise
from domus.llm.quality_classifier import quality_score, train_quality
from domus.llm.quality_rules import judge_quality
from domus.llm.repeated_text import remove_repeated_text
from domus.llm.simhash import simhash_components
from domus.llm.toxicity import toxicity_score, train_toxicity
from domus.llm.url_rules import judge_urls
from domus.llm.whitening import whiten
from domus.sources.tables import read_table


#: The key of the pseudonyms unless the environment variable PSEUDONYM_KEY names another.
DEFAULT_PSEUDONYM_KEY = "corpus"


def pseudonym_key() -> str:
    return os.environ.get("PSEUDONYM_KEY", DEFAULT_PSEUDONYM_KEY)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def byte_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-pair ids, and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", encoded_and_decoded("text", ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def without_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere.

    Column ``text`` is the text left; where a cut splits a character, U+FFFD stands for what remains of it.
    """
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeated_text(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, its distance from its language, and whether it is kept."""
    return judge_quality(read_table(spark, data_dir, "documents", ["doc_id", "lang", "text"]))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates that each document belongs to, and the one document it keeps."""
    return labelled_components(near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"])))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    documents = read_table(spark, data_dir, "documents")
    return pseudonymise(documents, pseudonym_key(), count="n_pseudonyms")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used, by site rules and junk patterns."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = _fold(3) == 1
    model = train_quality(documents, read_table(spark, data_dir, "labels"), ~held_out)
    return _scored(documents, quality_score(model, "text"), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    held_out = _fold(5) == 0
    model = train_toxicity(documents, read_table(spark, data_dir, "labels"), ~held_out)
    return _scored(documents, toxicity_score(model, "text"), held_out)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight strongest components of all, scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one of 16 clusters that each embedding belongs to, with how tight the clusters are."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, and the group of documents with nearly the same one."""
    return simhash_components(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
