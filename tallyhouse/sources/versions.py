"""A crash-safe commit protocol for replacing files in a plain Parquet directory.

Spark's overwrite mode empties the target before writing. Here, new files are first staged in
``_versions/<table>/<id>/new`` and committed by writing their metadata file. They are then swapped
with the files they replace, which move to the sibling ``old`` directory. If a job fails midway, the
next job to access the table completes the move.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from threading import RLock
from uuid import uuid4

from pyspark.sql import SparkSession

from tallyhouse.files import Folder, NewFolder

RETAINED_VERSIONS = 1

_METADATA_FILE = "_table.json"
# Track ownership so that a run deletes only the files it wrote.
_RUN_ID = uuid4().hex
_owned_files: set[str] = set()
_owned_versions: dict[str, list[NewFolder]] = defaultdict(list)
_locks: dict = {}


class TableVersions:
    """Manages a table's directory and version history. Supports only one process at a time."""

    def __init__(self, spark: SparkSession, path: str):
        parent, slash, self._table = path.rstrip("/").rpartition("/")
        self._spark = spark
        self._root = Folder(spark, parent or f"{slash}.")
        self._history = f"_versions/{self._table}"
        self._expendable = _owned_versions[path]
        # Another thread may read a streaming table while a micro-batch is being committed.
        self._lock = _locks.setdefault(path, RLock())

    def note(self) -> dict:
        """Finish any interrupted commit and return the latest commit metadata (empty if none)."""
        with self._lock:
            for name in self._root.sizes(self._history):
                self._move_in(f"{self._history}/{name}")
            return self._note_in(self._table)

    def files(self) -> dict[str, int]:
        sizes = self._root.sizes(self._table)
        return {name: size for name, size in sizes.items() if name.endswith(".parquet")}

    def superseded(self) -> list[str]:
        return [
            f"{self._root.path}/{self._history}/{n}"
            for n in self._root.sizes(self._history)
        ]

    def begin(self) -> NewFolder:
        """Return a directory for the next version. Stage files in its ``new`` subdirectory."""
        return NewFolder(self._spark, f"{self._root.path}/{self._history}")

    def commit(
        self, version: NewFolder, metadata: dict, replaced: Sequence[str] | None
    ) -> None:
        """Commit a version, replacing the files in ``replaced``, or all files if it is None."""
        metadata_json = json.dumps(metadata | {"run": _RUN_ID, "replaced": replaced})
        _owned_files.update(version.sizes("new"))
        with self._lock:
            owns_previous_commit = self.note().get("run", _RUN_ID) == _RUN_ID
            version.write_text(f"new/{_METADATA_FILE}", metadata_json)
            self._move_in(f"{self._history}/{version.name}")

            old_files = version.sizes("old").keys() - {_METADATA_FILE}
            if owns_previous_commit and old_files <= _owned_files:
                _owned_files.difference_update(old_files - {"_SUCCESS"})
                self._expendable.append(version)
            if len(self._expendable) > RETAINED_VERSIONS:
                self._expendable.pop(0).discard()

    def _move_in(self, version: str) -> None:
        """Complete any pending file moves for a committed version. The metadata file moves last."""
        metadata = self._note_in(f"{version}/new")
        if not metadata:
            return
        old_files = new_files = [""]
        if metadata["replaced"] is not None:
            staged = [
                n for n in self._root.sizes(f"{version}/new") if n.endswith(".parquet")
            ]
            old_files = [*metadata["replaced"], _METADATA_FILE]
            new_files = [*staged, _METADATA_FILE]
        for name in old_files:
            if self._root.has(f"{self._table}/{name}"):
                self._root.move(f"{self._table}/{name}", f"{version}/old/{name}")
        for name in new_files:
            self._root.move(f"{version}/new/{name}", f"{self._table}/{name}")

    def _note_in(self, folder: str) -> dict:
        path = f"{folder}/{_METADATA_FILE}"
        return json.loads(self._root.read_text(path)) if self._root.has(path) else {}
