"""Transaction ingestion: snapshots and samples of the extract, and CSV and JSON exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.jobs import job
from tallyhouse.operators import profiling
from tallyhouse.operators.sampling import SAMPLE_FRACTION, SEED, fixed_size_sample
from tallyhouse.schemas import EXPORT_LINES, SOURCE
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.exports import parse_csv_lines, parse_json_lines
from tallyhouse.sources.inputs import read_export_lines, read_raw
from tallyhouse.sources.outputs import Outputs

FULL_SNAPSHOT = "transactions_full.parquet"
SAMPLE_SNAPSHOT = "transactions_sample.parquet"
EXTRACT_SHAPES = "extract_shapes"


def save_extract(
    source_df: DataFrame,
    outputs: Outputs,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Save the full and sample snapshots and their shapes, and return the full snapshot."""

    def save_full() -> DataFrame:
        return outputs.table(FULL_SNAPSHOT).replace(source_df)

    def save_sample() -> DataFrame:
        return outputs.table(SAMPLE_SNAPSHOT).replace(
            fixed_size_sample(source_df, fraction, seed)
        )

    full_df, sample_df = run_concurrently(outputs.spark, [save_full, save_sample])
    shapes = profiling.count_rows_and_columns(
        {FULL_SNAPSHOT: full_df, SAMPLE_SNAPSHOT: sample_df}
    )
    outputs.table(EXTRACT_SHAPES).replace(shapes)
    return full_df


def quarantine_malformed(parsed_df: DataFrame, outputs: Outputs) -> DataFrame:
    """Quarantine malformed lines with their raw text, and return all parsed lines without it."""
    lines_df = materialize(
        parsed_df.withColumn("line", expr("IF(malformed, line, NULL)"))
    )
    malformed_df = lines_df.where("malformed").select(EXPORT_LINES.fieldNames())
    outputs.table("malformed_lines").replace(malformed_df)
    return lines_df.drop("line")


def to_raw_transactions(lines_df: DataFrame) -> DataFrame:
    """Convert well-formed lines to raw transactions, preserving line order in ``source_row``."""
    return lines_df.where("NOT malformed").selectExpr(
        "line_id AS source_row", *SOURCE.fieldNames()
    )


def _ingest(parsed_df: DataFrame, outputs: Outputs) -> DataFrame:
    lines_df = quarantine_malformed(parsed_df, outputs)
    outputs.table(FULL_SNAPSHOT).replace(to_raw_transactions(lines_df))
    return lines_df


@job
def extract_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the source unchanged as a full snapshot and a seeded 10% sample; return the former."""
    return save_extract(read_raw(spark, data_dir), Outputs(spark, output_dir))


@job
def exact_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return a reproducible sample of exactly 10% of the raw rows, without cleaning."""
    sample_df = fixed_size_sample(read_raw(spark, data_dir))
    return Outputs(spark, output_dir).table(SAMPLE_SNAPSHOT).replace(sample_df)


@job
def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read CSV exports into a raw snapshot and quarantine the malformed lines."""
    parsed_df = parse_csv_lines(read_export_lines(spark, data_dir, "csv_lines"))
    return _ingest(parsed_df, Outputs(spark, output_dir))


@job
def json_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read JSON-lines exports into a raw snapshot and quarantine the malformed lines."""
    parsed_df = parse_json_lines(read_export_lines(spark, data_dir, "json_lines"))
    return _ingest(parsed_df, Outputs(spark, output_dir))


@job
def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: missing, blank and distinct counts, and maximum text length."""
    return profiling.profile_columns(
        read_raw(spark, data_dir).select(SOURCE.fieldNames())
    )
