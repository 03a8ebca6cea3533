"""Deduplicate lines across a corpus by exact match or bounded edit distance.

Two lines are within one edit if they share a deletion *variant*: the same text around a gap where
zero or one characters were deleted. A variant includes its gap position, so all lines that share
it are within the edit bound of each other. Each line is therefore compared only with the earliest
line sharing the variant, which avoids enumerating all pairs.

A line has twice as many variants as characters, so hashing each from scratch would take quadratic
time. Instead, keys are built incrementally in three stages: the half of the line without the gap,
then everything but a short segment, then the remainder. After each stage, variants whose partial
key occurs in no other line are pruned, since they cannot match. Only DataFrame operations are used.

The same search is then repeated at word level.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    levenshtein,
    lit,
    octet_length,
    posexplode,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import (
    WHITESPACE,
    hint_shuffle_hash,
    deduplicate_by_id,
    leaves_only_its_result,
    let,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import first_per_key
from tallyhouse.scratch import materialize

_LINE_KEY = ["doc_id", "line_no"]
# Gap positions covered by a row after each stage, in terms of the unhashed unit count (size).
_HALF = "size DIV 2 + 1"
_STRETCH = "floor(sqrt(size)) + 1"
_POINT = "1"


@dataclass(frozen=True)
class _Bound:
    """A maximum edit distance of ``edits`` between lines with at least ``least`` units.

    ``units`` is a SQL expression for the characters or words of ``line``. ``length`` and ``cut``
    name the SQL functions that count and slice them. ``holds`` checks whether the units of two
    lines are within the bound.
    """

    edits: int
    least: int
    units: str
    length: str
    cut: str
    holds: Callable[[Column, Column], Column]

    @classmethod
    def in_characters(cls, max_edits: int, min_chars: int) -> "_Bound":
        return cls(
            max_edits,
            min_chars,
            "line",
            "length",
            "substring",
            lambda a, b: _is_within_edit_distance(a, b, max_edits),
        )

    @classmethod
    def of_one_word(cls, min_words: int) -> "_Bound":
        # Splitting on a literal space is much cheaper than splitting on a regex character class.
        normalised_sql = "line"
        for char in WHITESPACE.replace(" ", ""):
            normalised_sql = f"replace({normalised_sql}, chr({ord(char)}), ' ')"
        words_sql = f"array_remove(split({normalised_sql}, ' '), '')"
        return cls(
            1, min_words, words_sql, "array_size", "slice", _is_within_one_word_edit
        )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 12, min_words: int | None = 10
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and ``n_dropped`` for each document.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. A line is dropped if
    any earlier line, kept or not, is identical or within ``max_edits`` character insertions,
    deletions or substitutions. Lines shorter than ``min_chars`` must match exactly, since one edit
    changes them too much. Each edit beyond the first multiplies the cost by the line length.

    A line is also dropped if it is within one word insertion, deletion or substitution of an
    earlier line and both have at least ``min_words`` whitespace-separated words. Set
    ``min_words=None`` to compare characters only, or ``max_edits=0`` to drop exact duplicates only.

    Blank lines are always kept. A null text stays null and has no lines; a document whose lines
    are all dropped gets an empty text. Null and duplicate ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored.
    """
    texts = deduplicate_by_id(docs).select("doc_id", col("text").cast("string"))
    bounds = [_Bound.in_characters(max_edits, min_chars)] if max_edits else []
    if max_edits and min_words is not None:
        bounds.append(_Bound.of_one_word(min_words))
    kept_line_nos = coalesce("kept", array())
    kept_lines = let(
        _split_lines(), lambda lines: transform(kept_line_nos, lambda i: lines[i])
    )
    n_lines = coalesce(array_size(_split_lines()), lit(0)).cast("long")
    return texts.join(
        hint_shuffle_hash(_find_kept_lines(texts, bounds)), "doc_id", "left"
    ).select(
        "doc_id",
        when(isnotnull("text"), array_join(kept_lines, "\n")).alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - size(kept_line_nos)).alias("n_dropped"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


@leaves_only_its_result
def _find_kept_lines(texts: DataFrame, bounds: list[_Bound]) -> DataFrame:
    """Return ``doc_id`` and ``kept``, the sorted line numbers that remain after deduplication."""
    lines = texts.select("doc_id", posexplode(_split_lines()).alias("line_no", "line"))
    has_content = col("line").rlike(f"[^{WHITESPACE}]")
    # Give each blank line a unique key so it is never treated as a duplicate.
    dedup_key = when(has_content, col("line")).otherwise(concat_ws("\n", *_LINE_KEY))
    digests = lines.select(*_LINE_KEY, unhex(sha2(dedup_key, 256)).alias("digest"))
    kept = firsts = materialize(
        first_per_key(digests, ["digest"], *_LINE_KEY).select(_LINE_KEY)
    )
    for bound in bounds:
        duplicates = _find_near_duplicate_lines(
            texts, lines.where(has_content), firsts, bound
        )
        kept = kept.join(duplicates, _LINE_KEY, "left_anti")
    return kept.groupBy("doc_id").agg(sort_array(collect_list("line_no")).alias("kept"))


@leaves_only_its_result
def _find_near_duplicate_lines(
    texts: DataFrame, lines: DataFrame, firsts: DataFrame, bound: _Bound
) -> DataFrame:
    """Return the keys of first occurrences (``firsts``) within ``bound`` of an earlier line."""
    halves = _refine_variants(
        _build_initial_variants(lines, bound), _HALF, bound
    ).select(*_LINE_KEY, "tag", "key")
    candidate_keys = (
        _shared(halves)
        .join(firsts, _LINE_KEY, "left_semi")
        .groupBy(_LINE_KEY)
        .agg(collect_set("key").alias("keys"))
        .groupBy("doc_id")
        .agg(collect_list(struct("line_no", "keys")).alias("wanted"))
    )
    candidates = materialize(
        texts.join(hint_shuffle_hash(candidate_keys), "doc_id")
        .select("doc_id", "wanted", _split_lines().alias("lines"))
        .select("doc_id", "lines", inline("wanted"))
        .selectExpr(*_LINE_KEY, "keys", "lines[line_no] AS line")
    )

    halves = _refine_variants(_build_initial_variants(candidates, bound), _HALF, bound)
    halves = halves.where("array_contains(keys, key)").drop("line", "keys")
    segments = _shared(_refine_variants(halves, _STRETCH, bound))
    variants = materialize(
        _refine_variants(segments, _POINT, bound).select(*_LINE_KEY, "tag", "key")
    )
    first_line_key = when(count("*") > 1, F.min(struct(*_LINE_KEY)))
    earliest = variants.groupBy("key").agg(first_line_key.alias("earlier"))
    matched = lookup(variants, earliest.dropna(), ["key"], spread_by="tag")
    later = matched.where(col("earlier") < struct(*_LINE_KEY)).select(
        *_LINE_KEY, "earlier"
    )

    units = candidates.selectExpr(*_LINE_KEY, f"{bound.units} AS units")
    pairs = materialize(later.distinct().join(units, _LINE_KEY))
    originals = units.select(
        struct(*_LINE_KEY).alias("earlier"), col("units").alias("original")
    )
    compared = lookup(pairs, originals, ["earlier"], spread_by="units")
    return compared.where(bound.holds(col("units"), col("original"))).select(_LINE_KEY)


def _build_initial_variants(lines: DataFrame, bound: _Bound) -> DataFrame:
    """Build each line's unhashed variant rows, with and without a deletion.

    Each row represents all variants whose gap is in ``rest``, with ``size`` units left to hash.
    Gaps beyond the first are encoded in the text as line feeds.
    """
    rows = lines.withColumns({"tag": xxhash64("line"), "rest": expr(bound.units)})
    rows = rows.withColumn(
        "long_enough", expr(f"{bound.length}(rest) >= {bound.least}")
    )
    for _ in range(bound.edits - 1):
        gaps = rows.withColumn("gap", expr("explode(sequence(0, 2 * length(rest)))"))
        insert_gap_sql = (
            r"left(rest, gap DIV 2) || '\n' || substring(rest, (gap + 3) DIV 2)"
        )
        rows = gaps.withColumn("rest", expr(insert_gap_sql)).drop("gap")
    sizes_sql = f"array({bound.length}(rest), {bound.length}(rest) - 1)"
    # Avoid a length filter: predicate pushdown would split each line into words twice.
    variants = rows.withColumn(
        "size", expr(f"explode(IF(long_enough, {sizes_sql}, NULL))")
    )
    return variants.withColumn("key", col("size").cast("long")).drop("long_enough")


def _refine_variants(variants: DataFrame, width: str, bound: _Bound) -> DataFrame:
    """Split the gap positions into ranges of ``width`` and hash the units outside each range."""
    ranges = variants.withColumn(
        "first", expr(f"explode(sequence(0, size, int({width})))")
    )
    tail_len = f"greatest(size - first - int({width}) + 1, 0)"
    slice_fn = bound.cut
    end = f"{bound.length}(rest) - {tail_len}"
    updates = {
        "key": f"xxhash64(key, first, {slice_fn}(rest, 1, first), {slice_fn}(rest, {end} + 1, {tail_len}))",
        "rest": f"{slice_fn}(rest, first + 1, {end} - first)",
        "size": f"size - first - {tail_len}",
    }
    return ranges.withColumns({name: expr(sql) for name, sql in updates.items()}).drop(
        "first"
    )


def _shared(variants: DataFrame) -> DataFrame:
    """Return the variants whose key also occurs in a line with different text."""
    materialized = materialize(variants)
    keys = (
        materialized.groupBy("key")
        .agg(expr("min(tag) < max(tag) AS shared"))
        .where("shared")
    )
    salted = materialized.withColumn("spread", xxhash64(*_LINE_KEY))
    flagged = lookup(salted, materialize(keys), ["key"], spread_by="spread")
    return flagged.where("shared").select(materialized.columns)


def _is_within_edit_distance(one: Column, other: Column, max_edits: int) -> Column:
    """Check for edit distance <= ``max_edits``, trimming the common prefix and suffix for speed."""
    steps = lit([2**bit for bit in reversed(range(30))])

    def strip_prefix_and_reverse(pair: Column) -> Column:
        def extend_prefix(offset: Column, step: Column) -> Column:
            a, b = (substring(pair[side], offset + 1, step) for side in (0, 1))
            return when(a == b, offset + step).otherwise(offset)

        valid_steps = F.filter(steps, lambda step: step <= octet_length(pair[0]))
        return aggregate(
            valid_steps,
            lit(0),
            extend_prefix,
            lambda offset: transform(
                pair, lambda line: reverse(substr(line, offset + 1))
            ),
        )

    trimmed = let(
        let(array(one, other), strip_prefix_and_reverse), strip_prefix_and_reverse
    )
    return let(trimmed, lambda pair: levenshtein(pair[0], pair[1], max_edits) >= 0)


def _is_within_one_word_edit(one: Column, other: Column) -> Column:
    """Check whether two word arrays match after one edit at their first mismatch."""

    def suffixes_match(pair: Column) -> Column:
        def get_suffix(words: Column, other_words: Column) -> Column:
            n_skipped = (array_size(words) >= array_size(other_words)).cast("int")
            return F.slice(words, first_mismatch + n_skipped, array_size(words))

        word_matches = zip_with(pair[0], pair[1], lambda a, b: a.eqNullSafe(b))
        first_mismatch = array_position(word_matches, False).cast("int")
        return get_suffix(pair[0], pair[1]) == get_suffix(pair[1], pair[0])

    return let(array(one, other), suffixes_match)
