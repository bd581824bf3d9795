"""A corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept and the
folder of the source tables. All but the last return documents with all
their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from staybase.llm import exact_dedup, language_id, mixing, near_duplicates, packing
from staybase.llm.corpus import read_documents
from staybase.sources.tables import fresh_folder


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no known language is recognised."""
    return language_id.readable_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.first_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words, some documents repeatedly."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into training sequences, as pieces with their token ids."""
    return packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language", keep_readable),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before it wrote."""
    docs, folder = read_documents(spark, sf_dir), fresh_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
