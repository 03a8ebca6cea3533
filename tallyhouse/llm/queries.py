"""Queries that take ``(spark, data_dir)`` and run one operator on a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from tallyhouse.llm import recipe
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.exact_duplicates import find_exact_duplicates
from tallyhouse.llm.languages import LanguageIdentifier
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.likeness import SimilarityConfig
from tallyhouse.llm.lines import drop_repeated_lines
from tallyhouse.llm.mixing import Mixture, sample_mixture
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import tokenise_and_chunk, pack_chunks
from tallyhouse.llm.urls import apply_url_rules


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes, with the match positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% three-word shingle similarity, keeping one per cluster."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, keeping the longest per group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on a 75% split, then predict the language of every document."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    labelled = LanguageIdentifier.train(docs.where("NOT held_out")).label(docs)
    return labelled.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, with a checksum of each chunk's token ids."""
    chunks = tokenise_and_chunk(
        read_table(spark, data_dir, "documents"), recipe.SEQUENCE_TOKENS
    )
    chunk_metadata = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_chunks(chunk_metadata, recipe.SEQUENCE_TOKENS)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample by the recipe's weights, targeting the corpus word count in at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    return sample_mixture(docs, Mixture(recipe.WEIGHTS, max_epochs=2), recipe.domain())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line or differ from it by one character or word."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each crawled page as allowed or blocked based on its URL."""
    labelled_pages = apply_url_rules(
        read_table(spark, data_dir, "pages"), recipe.URL_RULES
    )
    return labelled_pages.select("page_id", "host", "path", "rule", "verdict")
