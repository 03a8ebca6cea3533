"""Cluster near-duplicate documents with MinHash LSH, without materializing candidate pairs.

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. Representatives are hashed into one bucket per band. Buckets with the same lowest id, the
   *pivot*, form a *neighbourhood*, which reduces shuffling for pairs that collide in many bands.
3. Neighbourhoods are split into blocks of bounded size. Each task takes a *tile* of two blocks,
   filters by signature, verifies on full shingle sets and returns a spanning forest.
4. The large-star/small-star algorithm computes connected components from those links.

The first pass pairs each block with its pivot in a single tile. This resolves typical
neighbourhoods and connects most of a very large one in linear time. To avoid missing links, a
second pass compares documents outside the largest component with the other blocks. It skips pairs
of *distinctive* documents, which have too many unique shingles between them to reach the threshold.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import (
    hint_shuffle_hash,
    deduplicate_by_id,
    leaves_only_its_result,
    ensure_parallelism,
    select_texts,
    filter_to_ids,
    exclude_ids,
)
from tallyhouse.llm.likeness import (
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
    Matcher,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize, materialize_measured

BLOCK_DOCS = 256

# When sizing blocks, this many shingles count as one additional document.
_SHINGLES_PER_DOC = 1024

# Member kinds in block order, mapped to the kinds they must be compared with. A new link needs one
# endpoint outside the largest component and one endpoint that is not distinctive.
_KINDS = {
    "outside AND distinctive": range(1, 3),
    "outside AND NOT distinctive": range(0, 4),
    "NOT outside AND NOT distinctive": range(0, 2),
    "NOT outside AND distinctive": range(1, 2),
}


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig | None = None,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Transitively linked documents form a connected component. Its id is the lowest ``doc_id``, and
    that document is kept. Null, empty and blank texts form singleton components. Null and duplicate
    ids are handled as in ``deduplicate_by_id``. Other columns are ignored. ``block_docs`` only
    controls how the work is partitioned.
    """
    return _compute_components(
        select_texts(deduplicate_by_id(docs)),
        likeness or SimilarityConfig(),
        block_docs,
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig | None = None
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all their columns."""
    deduped = deduplicate_by_id(docs)
    components = _compute_components(
        select_texts(deduped), likeness or SimilarityConfig(), BLOCK_DOCS
    )
    return exclude_ids(deduped, hint_shuffle_hash(components.where("NOT kept")))


@leaves_only_its_result
def _compute_components(
    texts: DataFrame, likeness: SimilarityConfig, block_docs: int
) -> DataFrame:
    matcher = Matcher(likeness)
    sketches = materialize(
        ensure_parallelism(texts).mapInArrow(matcher.sketch, SKETCH_SCHEMA)
    )
    exact_duplicates = _find_identical_shingle_sets(sketches)
    representatives = exclude_ids(sketches, exact_duplicates)
    members = _build_neighbourhoods(representatives, block_docs)
    signatures = filter_to_ids(sketches, members).select(
        "doc_id", "n_shingles", "signature"
    )
    contents = materialize(texts.join(signatures, "doc_id"))

    def find_links(blocks: DataFrame) -> DataFrame:
        tiles = _tiles(blocks).join(contents.drop("n_shingles"), "doc_id")
        grouped = tiles.groupBy("pivot", "row", "column")
        return grouped.applyInArrow(lambda tile: matcher.link(tile), LINK_SCHEMA)

    initial_members = members.selectExpr(
        "*", "doc_id AS component", "doc_id = pivot AS outside", "false AS distinctive"
    )
    blocks, max_blocks = materialize_measured(
        _in_blocks(initial_members), "coalesce(max(blocks), 0)"
    )
    roots = connected_components(find_links(blocks))
    if max_blocks > 2:
        candidates = blocks.where("blocks > 2").select(members.columns)
        candidates = _filter_link_candidates(
            candidates, filter_to_ids(contents, candidates), matcher, likeness.threshold
        )
        extra_links = find_links(
            _in_blocks(_flag_outside_largest_component(candidates, roots))
        )
        roots = connected_components(roots.union(extra_links))

    joined = lookup(
        exact_duplicates, roots.toDF("twin", "root"), ["twin"], spread_by="doc_id"
    )
    labels = joined.selectExpr("doc_id", "coalesce(root, twin) AS root").union(roots)
    return (
        texts.select("doc_id")
        .join(sketches.select("doc_id", "n_shingles"), "doc_id", "left")
        .join(labels, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(n_shingles, 0) AS n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
    )


def _with_min_id_per_duplicate_key(
    rows: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Keep rows with a duplicate key and add the key's lowest ``doc_id`` as ``output_col``."""
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias(output_col), count("*").alias("size")
    )
    min_ids = materialize(key_stats.where("size > 1").drop("size"))
    return (
        lookup(rows, min_ids, [key], spread_by="doc_id")
        .dropna(subset=output_col)
        .drop(key)
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each duplicate document to ``twin``, the lowest id with an identical shingle set."""
    duplicates = _with_min_id_per_duplicate_key(
        sketches.select("doc_id", "digest"), "digest", "twin"
    )
    return materialize(duplicates.where("doc_id != twin"))


def _build_neighbourhoods(sketches: DataFrame, block_docs: int) -> DataFrame:
    """Return one row per ``pivot`` and member, with the ``share`` of a block the member fills."""
    share = (1 + col("n_shingles") / _SHINGLES_PER_DOC) / block_docs
    buckets = transform("signature", lambda band, band_idx: xxhash64(band_idx, band))
    hashed = materialize(
        sketches.select("doc_id", share.alias("share"), buckets.alias("bucket"))
    )
    bucket_members = hashed.withColumn("bucket", explode("bucket"))
    return materialize(
        _with_min_id_per_duplicate_key(bucket_members, "bucket", "pivot").distinct()
    )


def _in_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood so that every ``block`` holds members of a single kind.

    ``blocks`` is the neighbourhood's block count. Each block must be compared with the blocks from
    ``first_partner`` to ``last_partner``, inclusive.
    """
    format_block_count = (
        "coalesce(ceil(sum(least(share, 1)) FILTER (WHERE {})), 0)".format
    )
    start_exprs = accumulate(
        map(format_block_count, _KINDS), "{} + {}".format, initial="0"
    )
    layouts = members.groupBy("pivot").agg(
        expr(f"array({', '.join(start_exprs)}) AS starts")
    )
    starts = col("starts")
    member_hash = xxhash64("pivot", "doc_id")

    def assign_block(kind: int, partner_kinds: range) -> Column:
        return struct(
            (starts[kind] + pmod(member_hash, starts[kind + 1] - starts[kind])).alias(
                "block"
            ),
            starts[len(_KINDS)].alias("blocks"),
            starts[partner_kinds.start].alias("first_partner"),
            (starts[partner_kinds.stop] - 1).alias("last_partner"),
        )

    assignments = (
        when(expr(condition), assign_block(kind, partner_kinds))
        for kind, (condition, partner_kinds) in enumerate(_KINDS.items())
    )
    joined = lookup(members, layouts, ["pivot"], spread_by="doc_id")
    return joined.withColumn("place", coalesce(*assignments)).select(
        *members.columns, "place.*"
    )


def _tiles(blocks: DataFrame) -> DataFrame:
    """Replicate each member to every tile (block pair) that includes its block."""
    return (
        blocks.where("first_partner <= last_partner")
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .where("partner != block")
        .selectExpr(
            "pivot",
            "least(block, partner) AS row",
            "greatest(block, partner) AS column",
            "doc_id",
            "component",
        )
    )


def _flag_outside_largest_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each member's ``component`` and flag those ``outside`` their pivot's largest one."""
    labelled = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labelled = materialize(labelled.withColumn("component", coalesce("root", "doc_id")))
    sizes = labelled.groupBy("pivot", "component").count()
    largest = sizes.groupBy("pivot").agg(
        expr("max(struct(count, component)).component AS bulk")
    )
    joined = lookup(labelled, largest, ["pivot"], spread_by="doc_id")
    return materialize(joined.withColumn("outside", expr("component != bulk")))


def _filter_link_candidates(
    members: DataFrame, contents: DataFrame, matcher: Matcher, threshold: float
) -> DataFrame:
    """Keep the members that could have a link, and flag those that are ``distinctive``.

    Both checks run in linear time using the fraction of a document's shingles that no other member
    has. With threshold t, a fraction above 1 - t rules out any link, as for documents that share
    only boilerplate. A fraction above (1 - t) / (1 + t) on both sides rules out a link between
    that pair, as for two documents generated from the same template.
    """
    shingles = contents.select("doc_id", "text").mapInArrow(
        matcher.list_shingles, "doc_id long, shingle long"
    )
    doc_id_if_unique = expr("IF(count(*) = 1, min(doc_id), NULL) AS doc_id")
    shingle_owners = shingles.groupBy("shingle").agg(doc_id_if_unique)
    unique_counts = (
        shingle_owners.dropna().groupBy("doc_id").count().join(contents, "doc_id")
    )
    unique_fractions = unique_counts.selectExpr("doc_id", "count / n_shingles AS own")
    # Subtract a tolerance so rounding error cannot exclude a link exactly at the threshold.
    fraction = coalesce("own", lit(0.0)) - 1e-6
    return (
        members.join(unique_fractions, "doc_id", "left")
        .where(fraction <= 1 - threshold)
        .select(
            *members.columns,
            (fraction > (1 - threshold) / (1 + threshold)).alias("distinctive"),
        )
    )
