"""From raw documents to packed training sequences.

Toxic documents go, repeated passages are cut, one document of each group of near-duplicates
stays, sources are mixed to their target weights, and the mix is packed into sequences.
Each stage is written to the shared folder and read again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendspark.llm import mixing, packing, passages, simhash, toxicity
from trendspark.llm.encoding import read_tokenizer
from trendspark.workspace import new_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted on the folder's labels does not call toxic."""
    return toxicity.keep_harmless(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one holds; all documents stay."""
    return passages.remove_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs, shingle_words=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of each document, and its place in sequences of 2048 tokens."""
    return packing.pack_documents(docs, read_tokenizer(spark, "byte_bpe_50k.json"), length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeats),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
