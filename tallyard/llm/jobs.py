"""Named jobs over the text tables of a data folder.

Each takes a session and the folder holding the tables (``<name>.parquet``), runs one operator with
its production settings over a whole table and returns a row for each of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm import (
    byte_bpe,
    language_id,
    language_model,
    lexical_search,
    page_text,
    personal_data,
    quality_rules,
    simhash,
    token_counts,
    vector_search,
)
from tallyard.llm.corpus_tables import read_corpus
from tallyard.llm.mixing import mix_sources
from tallyard.llm.sharding import shard_by_bytes


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(read_corpus(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in one of sixteen shards of near equal size."""
    return shard_by_bytes(read_corpus(spark, data_dir), shards=16)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a recurrent model that learned from six sevenths of them."""
    held = language_id.held_out(F.col("doc_id"), 7)
    return language_model.score_texts(read_corpus(spark, data_dir), held)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_articles(read_corpus(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_corpus(spark, data_dir)
    held = language_id.held_out(F.col("doc_id"), 4)
    model = language_id.train(docs.where(~held))
    found = language_id.identify(docs.withColumn("held_out", held), model, carry=("held_out",))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, sources weighing 1, 2, 3."""
    return mix_sources(read_corpus(spark, data_dir), weights=(1, 2, 3), max_repeats=3)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document and the group of documents that it is nearly equal to."""
    return simhash.near_duplicates(read_corpus(spark, data_dir), words_per_shingle=4, radius=4)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault counts of each document and whether it is good enough to keep."""
    docs = read_corpus(spark, data_dir)
    classifier = quality_rules.train(docs, read_corpus(spark, data_dir, "labels"))
    return quality_rules.judge(docs, classifier)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    return byte_bpe.encode_texts(read_corpus(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings nearest to every hundredth one, by exact inner product."""
    vectors = vector_search.scaled(read_corpus(spark, data_dir, "embeddings"), scale=1024)
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they fit a window of 512."""
    return token_counts.count_tokens(read_corpus(spark, data_dir), limit=512)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical_search.rank_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"), k=10)
