"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last only filter ``documents``, leaving rows unchanged and preserving any extra
columns. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import recipe
from tallyhouse.llm.corpus import leaves_only_its_result, read_table
from tallyhouse.llm.exact_duplicates import drop_exact_duplicates
from tallyhouse.llm.languages import LanguageIdentifier
from tallyhouse.llm.mixing import Mixture, mix_documents
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import tokenise_and_chunk, pack_chunks


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unrecognised languages.

    Texts that are null or contain no letters are also dropped. The same filter applies to labelled
    and unlabelled documents.
    """
    return LanguageIdentifier.train(docs).accepted(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Rows with a null id are dropped, and only one row is kept per id.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, as close to the recipe weights as one epoch allows.

    A null language or source is allocated a budget like any other value.
    """
    return mix_documents(docs, Mixture(recipe.WEIGHTS, share=0.8), recipe.domain())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document into chunks of token ids and assign each a sequence and an offset."""
    return pack_chunks(
        tokenise_and_chunk(docs, recipe.SEQUENCE_TOKENS), recipe.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    Each intermediate output is deleted once the next is complete, so at most two exist at a time.
    """
    return _apply_stages(read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


@leaves_only_its_result
def _apply_stages(
    docs: DataFrame, stages: list[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    *upstream, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        _apply_stages(docs, upstream, sf_dir) if upstream else docs,
        sf_dir,
    )
