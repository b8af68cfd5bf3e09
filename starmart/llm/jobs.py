"""Ready-to-run jobs over a folder of tables: ``job(spark, folder)`` applies an operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import bytebpe, languages, licenses, masked_lm, near_vectors, ngram_join, packing, passages, repeats, resampling, topk, urls, vector_codes


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in each document."""
    return licenses.scan_licenses(_documents(spark, folder))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors.link_near_vectors(_embeddings(spark, folder))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return languages.predict_languages(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.join_near_duplicates(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents have in common with earlier ones."""
    return passages.repeated_passages(_documents(spark, folder))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that occur twice."""
    return repeats.repeat_digests(_documents(spark, folder))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bytebpe.round_trip_digests(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return topk.nearest_to_every_fiftieth(_embeddings(spark, folder))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words follow from their neighbours."""
    return masked_lm.score_documents(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of 4096 tokens filled with all documents."""
    return packing.pack_documents(_documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return urls.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight bytes for each embedding."""
    return vector_codes.compress_vectors(_embeddings(spark, folder))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to look like the benchmark texts."""
    return resampling.draw_like(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
