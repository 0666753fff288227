"""Prepare a document corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
its result is stored and becomes the next stage's input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import byte_pairs, decontamination, near_dedup, quality, substring_dedup
from voltaic.session import checkpoint_dir
from voltaic.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents unlike trusted text of their language."""
    return quality.classify(docs, read_table(spark, data_dir, "labels")).where("keep").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that several documents share; drop documents left empty."""
    cut = (substring_dedup.drop_repeated_passages(docs, in_place=True)
           .where("n_removed = 0 or n_removed < n_words"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.with_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return byte_pairs.encode(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing the result of each."""
    docs = read_table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
