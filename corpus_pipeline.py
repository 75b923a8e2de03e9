"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage before it kept.
All but the last return the columns of documents; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm import byte_bpe, personal_data, stages
from tallyard.llm.corpus_tables import read_corpus
from tallyard.session import checkpoint_dir, work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    checkpoint_dir(spark)
    return stages.keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    checkpoint_dir(spark)
    return stages.keep_one_of_each_group(docs, words_per_shingle=4, radius=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    checkpoint_dir(spark)
    return stages.repeat_to_mix(docs, weights=(1, 2, 3), max_repeats=3)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with digests of them and of what they decode to."""
    return byte_bpe.encode_texts(docs, keep_ids=True)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data masking", mask_personal_data),
    ("source mixing", mix_sources),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing and rereading the result of each."""
    docs = read_corpus(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-stage-{i + 1}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
