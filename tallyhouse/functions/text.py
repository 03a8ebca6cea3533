"""Text normalisation. The source represents missing values in several ways, and each kind of column
has its own policy for nulls and blank strings."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring,
    translate,
    trim,
    upper,
    when,
)

UNKNOWN = "UNKNOWN"

# Unicode whitespace and the four ASCII separators. Spark's built-in trim only removes spaces.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Maps each lowercase accented Latin letter to its base letter.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def _starts_with_printable_ascii(text: Column) -> Column:
    """Check for a leading non-space printable ASCII character, to skip most trimming cheaply."""
    return (text >= "!") & (text < "\x7f")


def strip_whitespace(column: str) -> Column:
    text = col(column)
    is_trimmed = _starts_with_printable_ascii(text) & _starts_with_printable_ascii(
        substring(text, -1, 1)
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def is_blank(column: str) -> Column:
    return ~_starts_with_printable_ascii(col(column)) & (
        btrim(column, lit(WHITE_SPACE)) == ""
    )


def normalise_category(column: str) -> Column:
    """Trim and uppercase. Nulls become UNKNOWN, while blank values become empty strings."""
    return coalesce(upper(strip_whitespace(column)), lit(UNKNOWN))


def normalise_category_code(column: str) -> Column:
    """Trim and uppercase. Nulls and blank values both become UNKNOWN."""
    return when(~is_blank(column), upper(strip_whitespace(column))).otherwise(UNKNOWN)


def unknown_if_blank(column: str) -> Column:
    """Replace blank values with UNKNOWN. Nulls and other values are preserved without trimming."""
    return when(is_blank(column), UNKNOWN).otherwise(col(column))


def is_known(column: str) -> Column:
    """Return a filter condition for a cleaned column that is neither null nor UNKNOWN."""
    return col(column) != UNKNOWN


def normalise_name(column: str) -> Column:
    """Lowercase a name and remove accents and punctuation for fuzzy matching."""
    unaccented = translate(
        lower(column),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    words = regexp_replace(
        regexp_replace(unaccented, r"\p{M}", ""), r"[^\p{L}\p{N}]+", " "
    )
    return coalesce(nullif(trim(words), lit("")), strip_whitespace(column))
