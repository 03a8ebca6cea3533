"""Fault injection for interrupting a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tallyhouse.sources.tables import SavedTable


class Stop(Exception):
    pass


@contextmanager
def stopping_before(table_name: str) -> Iterator[None]:
    """Raise ``Stop`` after the named table's data is written but before it is committed."""
    original_commit = SavedTable._commit

    def commit_or_fail(table: SavedTable, *args) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise Stop(table_name)
        original_commit(table, *args)

    with patch.object(SavedTable, "_commit", commit_or_fail):
        yield
