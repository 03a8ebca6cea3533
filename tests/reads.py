"""Which Parquet folders the actions of a job read."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def noting_reads() -> Iterator[list[tuple[str, int]]]:
    """For every write, collect or count in the block, each folder it reads and the rows there."""
    reads: list[tuple[str, int]] = []

    def noting(action: Callable) -> Callable:
        def note_and_run(subject: DataFrame | DataFrameWriter, *arguments):
            rows = subject if isinstance(subject, DataFrame) else subject._df
            sizes = Counter()
            for uri in rows.inputFiles():
                file = Path(unquote(urlparse(uri).path))
                sizes[file.parent.name] += pq.read_metadata(file).num_rows
            reads.extend(sizes.items())
            return action(subject, *arguments)

        return note_and_run

    with (
        patch.object(DataFrameWriter, "parquet", noting(DataFrameWriter.parquet)),
        patch.object(DataFrame, "collect", noting(DataFrame.collect)),
        patch.object(DataFrame, "count", noting(DataFrame.count)),
    ):
        yield reads
