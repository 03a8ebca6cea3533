"""Tables stored as plain Parquet directories, so any reader sees exactly the current rows."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import StructType

from tallyhouse.files import NewFolder
from tallyhouse.operators.joins import (
    anti_join,
    semi_join,
    select_keys_with_size_estimate,
)
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.versions import TableVersions

# Each upsert also compacts up to this many small files to keep them from accumulating.
_SMALL_FILES, _SMALL_FILE_BYTES = 32, 8 << 20
_MAX_PLACES_TO_BROADCAST = 2_000_000


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to a staging directory, where they can be validated before publishing."""

    version: NewFolder
    rows: DataFrame


class SavedTable:
    """A Parquet table at ``path``. ``key`` is required only for upserts.

    Appends and upserts take an optional ``batch`` ID and are skipped if it matches the last
    committed batch ID. This makes replaying a stream's last micro-batch idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.versions = TableVersions(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed. A partial write does not count."""
        return bool(self.versions.note())

    def last_batch(self) -> str | None:
        return self.versions.note().get("batch")

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays valid until its files are rewritten."""
        return self.spark.read.schema(self._schema()).parquet(self.path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. ``rows`` may be derived from the table itself."""
        self.publish(self.draft(rows))
        return self.read()

    def draft(self, rows: DataFrame) -> StagedWrite:
        version = self.versions.begin()
        rows.write.parquet(f"{version.path}/new")
        return StagedWrite(
            version, self.spark.read.schema(rows.schema).parquet(f"{version.path}/new")
        )

    def publish(self, staged: StagedWrite, batch: str | None = None) -> None:
        """Commit a staged write, replacing the table's contents."""
        self._commit(staged, batch, None)

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows. New columns are added to the schema and are null in existing rows.

        Existing files are left untouched, except that streaming batches may trigger compaction.
        """
        if not self.exists():
            self.publish(self.draft(rows), batch)
        elif not batch or batch != self.last_batch():
            self._commit(self.draft(_union_by_name(self._scan([]), rows)), batch, [])
            if batch:
                self.tidy()

    def tidy(self) -> None:
        """Compact small files once enough accumulate, so the file count scales with table size."""
        small_files = _select_small_files(self.versions.files())
        if len(small_files) == _SMALL_FILES:
            self._commit(
                self.draft(self._scan(small_files).hint("rebalance")), None, small_files
            )

    @scratch_scope()
    def upsert(
        self,
        rows: DataFrame,
        batch: str | None = None,
        delete_when: Column | None = None,
    ) -> None:
        """Insert or replace one row per key, deleting keys whose rows match ``delete_when``.

        Matching scans only the key columns. Apart from small files, which are compacted, only
        files with a match are rewritten.
        """
        if not self.key:
            raise ValueError(f"{self.path} was opened without a key")
        keep = lit(True) if delete_when is None else ~delete_when
        if not self.exists():
            self.publish(self.draft(rows.where(keep)), batch)
        elif not batch or batch != self.last_batch():
            rows = materialize(rows)
            sizes = self.versions.files()
            keys = select_keys_with_size_estimate(rows, self.key)
            small_files = _select_small_files(sizes)
            merged_df = _union_by_name(
                anti_join(self._scan(small_files), keys, self.key), rows.where(keep)
            )
            matched_files, unchanged_df = self._files_matching(
                sizes.keys() - small_files, keys
            )
            staged = self.draft(
                _union_by_name(unchanged_df, merged_df.hint("rebalance"))
            )
            self._commit(staged, batch, small_files + matched_files)

    def accumulate(
        self,
        partial_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: str,
        delete_when: Column | None = None,
    ) -> None:
        """Merge a batch's partial aggregates into the stored aggregates by key, exactly once."""
        if self.exists():
            existing_df = semi_join(
                self.read(), partial_df.select(self.key).distinct(), self.key
            )
            partial_df = partial_df.union(existing_df.select(partial_df.columns))
        self.upsert(combine(partial_df), batch, delete_when)

    def _files_matching(
        self, files: set[str], keys: DataFrame
    ) -> tuple[list[str], DataFrame]:
        """Return the files that contain any of the keys, and the unmatched rows in those files."""
        if not files:
            return [], self._scan([])
        row_id = {
            "_file": col("_metadata.file_name"),
            "_row": col("_metadata.row_index"),
        }
        matched_df = semi_join(self._scan(files).withColumns(row_id), keys, self.key)
        matched_df = materialize(matched_df.select(*row_id))
        counts = dict(matched_df.groupBy("_file").count().collect())
        if not counts:
            return [], self._scan([])
        if sum(counts.values()) <= _MAX_PLACES_TO_BROADCAST:
            matched_df = broadcast(matched_df)
        unmatched_df = (
            self._scan(counts)
            .withColumns(row_id)
            .join(matched_df, list(row_id), "left_anti")
        )
        return list(counts), unmatched_df.drop(*row_id)

    def _scan(self, files: Iterable[str]) -> DataFrame:
        schema = self._schema()
        paths = [f"{self.path}/{name}" for name in files]
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        empty_df = self.spark.range(1).where("false")
        return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")

    def _schema(self) -> StructType:
        if not (metadata := self.versions.note()):
            raise FileNotFoundError(f"No complete table at {self.path}")
        return StructType.fromJson(metadata["schema"])

    def _commit(
        self, staged: StagedWrite, batch: str | None, replaced: list[str] | None
    ) -> None:
        metadata = {
            "schema": staged.rows.schema.jsonValue(),
            "batch": batch or self.last_batch(),
        }
        self.versions.commit(staged.version, metadata, replaced)


def _select_small_files(sizes: dict[str, int]) -> list[str]:
    smallest = sorted(sizes, key=sizes.get)[:_SMALL_FILES]
    return [name for name in smallest if sizes[name] < _SMALL_FILE_BYTES]


def _union_by_name(existing_df: DataFrame, rows: DataFrame) -> DataFrame:
    for name, dtype in existing_df.dtypes:
        if dict(rows.dtypes).get(name, dtype) != dtype:
            raise TypeError(f"{name} is saved as {dtype} and can't change")
    return existing_df.unionByName(rows, allowMissingColumns=True)
