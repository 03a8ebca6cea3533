"""Helpers for TIMESTAMP_NTZ values. None of them depend on the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, struct, to_json, trunc, when

from tallyhouse.schemas import TIMESTAMP


@dataclass(frozen=True)
class TimestampFormat:
    """A timestamp string format. Formats are always explicit, never inferred.

    ``shape`` is a regex that must match the whole string, because Spark's parsers also accept
    bare years, padding and zone offsets. ``pattern`` is a Spark datetime pattern, or None for ISO.
    """

    shape: str
    pattern: str | None = None

    def parse(self, column: str) -> Column:
        """Parse a timestamp column, returning null for other formats or invalid timestamps."""
        text = col(column)
        if self.pattern is None:
            parsed = text.try_cast(TIMESTAMP)
        else:
            # to_timestamp_ntz raises on invalid dates and try_to_timestamp applies the session
            # time zone; the JSON reader does neither.
            parsed = from_json(
                to_json(struct(text.alias("at"))),
                "at TIMESTAMP_NTZ",
                {"timestampNTZFormat": self.pattern},
            )["at"]
        return when(text.rlike(rf"\A{self.shape}\z"), parsed)


ISO = TimestampFormat(r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?")
DAY_FIRST = TimestampFormat(
    r"\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d", "dd/MM/yyyy HH:mm:ss"
)


def month_start(column: Column | str = "transaction_date") -> Column:
    """Return the first day of the month."""
    return trunc(column, "month")


def month_index(column: str) -> Column:
    """Return an index in which consecutive months differ by one, even across year boundaries."""
    return expr(f"year({column}) * 12 + month({column})")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time in seconds, including fractional seconds."""
    return expr(f"CAST(CAST({end} - {start} AS DECIMAL(20, 6)) AS DOUBLE)")


def time_bucket_start(column: str, minutes: int) -> Column:
    """Floor a timestamp to the start of its ``minutes``-long bucket, aligned to midnight."""
    bucket = f"(hour({column}) * 60 + minute({column})) DIV {minutes}"
    midnight = f"CAST(to_date({column}) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + ({bucket}) * INTERVAL {minutes} MINUTES")
