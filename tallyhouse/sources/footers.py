"""Discover the distinct schemas in a set of Parquet files by reading only their footers."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

FILES_PER_TASK = 256

_MAX_CONCURRENT_FOOTER_READS = 32


def select_one_file_per_schema(
    spark: SparkSession, files: Sequence[str], files_per_task: int = FILES_PER_TASK
) -> list[str]:
    """Return the first file URI, in name order, for each distinct schema.

    Lists longer than ``files_per_task`` are deduplicated on the executors first, which does not
    affect the result. The remaining footers are read on the driver via Spark's Hadoop file systems.
    """
    if len(files) > files_per_task:
        files = _deduplicate_schemas_on_executors(spark, files, files_per_task)
    return list(files) if len(files) <= 1 else _sift_in_session(spark, sorted(files))


def _deduplicate_schemas_on_executors(
    spark: SparkSession, files: Sequence[str], files_per_task: int
) -> list[str]:
    """Return the first file for each schema, plus all files whose footers PyArrow did not read."""

    @arrow_udf("string")
    def read_schemas(uris: pa.Array) -> pa.Array:
        schemas = []
        for uri in uris.to_pylist():
            try:
                fs, path = pyarrow.fs.FileSystem.from_uri(
                    uri.replace("s3a://", "s3://", 1)
                )
                schema = pq.read_metadata(path, filesystem=fs).schema
            except (OSError, pa.ArrowException):
                # A missing connector or credential would fail again, perhaps slowly, for each file.
                break
            # Drop the first line, which only identifies the Python object.
            schemas.append(str(schema).partition("\n")[2])
        return pa.array(schemas + [None] * (len(uris) - len(schemas)), pa.string())

    files_df = spark.createDataFrame(pa.table({"file": files}))
    first_files_df = (
        files_df.repartition(-(-len(files) // files_per_task))
        .select("file", coalesce(read_schemas("file"), "file").alias("layout"))
        .groupBy("layout")
        .agg(F.min("file").alias("file"))
    )
    return [row.file for row in first_files_df.select("file").collect()]


def _sift_in_session(spark: SparkSession, files: Sequence[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    to_uri = jvm.java.net.URI
    to_path = jvm.org.apache.hadoop.fs.Path
    read_footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter
    footer_filter = (
        jvm.org.apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    )

    def read_schema(file: str) -> str:
        footer = read_footer(hadoop_conf, to_path(to_uri(file)), footer_filter)
        return footer.getFileMetaData().getSchema().toString()

    file_by_schema: dict[str, str] = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for file, schema in zip(files, pool.map(read_schema, files), strict=True):
            file_by_schema.setdefault(schema, file)
    return list(file_by_schema.values())
