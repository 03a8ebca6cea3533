"""Reference DuckDB SQL for some of the queries, written for clarity rather than scale."""

from pathlib import Path


def load_sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
