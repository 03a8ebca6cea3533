"""Configuration for the standard training corpus, passed to the operators as arguments."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.llm.mixing import WILDCARD
from tallyhouse.llm.urls import ALLOW, BLOCK, UrlRule

SEQUENCE_TOKENS = 1024

URL_RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
]

# Documents have a source but no domain. Sources not listed here default to the web domain.
CURATED_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "reference": ["src4", "src5", "src6", "src7"],
}

WEIGHTS = {
    ("web",): 0.6,
    ("reference",): 0.2,
    ("books",): 0.2,
    (WILDCARD, "en"): 3.0,
}


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    curated = (
        when(col("source").isin(sources), name)
        for name, sources in CURATED_SOURCES.items()
    )
    return coalesce(*curated, lit("web"))
