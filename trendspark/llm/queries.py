"""Named queries of the corpus operators over a folder of tables.

Each takes a session and a folder with ``documents``, ``embeddings``, ``labels`` and ``benchmark`` as Parquet,
runs one operator over its whole table, and returns what its result comes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm import alignment, language, mixing, packing, passages, quality, search, simhash, token_files, toxicity, vectors
from trendspark.llm.encoding import read_piece_model, read_tokenizer
from trendspark.llm.tables import held_out
from trendspark.workspace import new_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of near-duplicates of every document."""
    groups = simhash.near_duplicates(_documents(spark, folder), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, by a model that never saw the held-out third."""
    docs = _documents(spark, folder)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), least_cosine=0.9)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out third."""
    docs = _documents(spark, folder)
    predicted = language.predict_languages(docs, language.fit_languages(docs))
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(_documents(spark, folder), read_tokenizer(spark, "byte_bpe_50k.json"), length=2048)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(pieces, length=2048)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files under the shared folder, and return where each document lies when read back."""
    path = new_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path, read_tokenizer(spark, "word_bpe_49k.json"))
    return token_files.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_verdicts(_documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that another, or an earlier place, already holds."""
    docs = _documents(spark, folder)
    return passages.remove_repeats(docs.select("doc_id", "text", "n_chars"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at target weights takes."""
    return mixing.mix_sources(_documents(spark, folder), weights=(3.0, 1.0, 2.0), share=1.5, max_times=2.0).drop("copies")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item."""
    return search.best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), best=10)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual their links are."""
    return alignment.align_tokenizers(_documents(spark, folder), read_tokenizer(spark, "byte_bpe_50k.json"), read_piece_model("piece_bpe_32k.model"))
