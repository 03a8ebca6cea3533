"""Corpus table reader and helpers shared by the document operators."""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    length,
    lit,
    md5,
    struct,
    to_json,
    transform,
)

from tallyhouse.operators.joins import estimated_bytes
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.scratch import materialize_result
from tallyhouse.session import temporary_settings

WHITESPACE = " \t\n\x0b\x0c\r"

_SPLIT_BYTES = 128 << 20
# Without this, the files of a completed shuffle stay on disk until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column collisions. Null text becomes empty."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results reference documents by id.

    Rows with a null id are dropped. Among rows that share an id, the longest text is kept, with
    ties broken by a hash of the row. If ids are already unique, the only cost is a scan of them.
    """
    df = docs.where(col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().where("count > 1").count() == 0:
        return df
    length_desc = length(text_or_empty()).desc()
    packed = df.select("doc_id", "text", struct("*").alias("row"))
    return first_per_key(packed, ["doc_id"], length_desc, md5(to_json("row"))).select(
        "row.*"
    )


def filter_to_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids_df``, with columns unchanged."""
    return _filter_by_id(docs, ids_df, "left_semi")


def exclude_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    return _filter_by_id(docs, ids_df, "left_anti")


def _filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids = ids_df.select("doc_id").alias("_listed")
    return docs.alias("_docs").join(ids, expr("_docs.doc_id = _listed.doc_id"), how)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow per-document rows, to avoid sorting the texts.

    These rows grow with the corpus, so they are never broadcast. Each task holds only the rows for
    its own partition.
    """
    return df.hint("shuffle_hash")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few files to use every core, ahead of expensive work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) * 2 > cores or estimated_bytes(df) > cores * _SPLIT_BYTES:
        return df
    return df.repartition(cores)


def leaves_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Make an operator run eagerly, materialize its result and clean up its intermediate files."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return materialize_result(partial(operator, df, *args, **kwargs))

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
