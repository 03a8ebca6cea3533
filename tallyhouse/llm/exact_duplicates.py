"""Incremental exact deduplication of a corpus.

Each accepted batch is indexed as a ``Snapshot`` with binary fuse filters over its digests. The
digests of a new batch are probed against those filters, and only the positives are joined to the
snapshots' buckets. Duplicates within the new batch are found separately, by grouping it. A digest
match only identifies candidates, whose texts are then compared byte for byte.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts all match. The longest text in code points is kept, with ties broken by the lowest id. Null
and duplicate ids are handled as in ``deduplicate_by_id``, and other columns are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    lit,
    pmod,
    replace,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    WHITESPACE,
    hint_shuffle_hash,
    deduplicate_by_id,
    leaves_only_its_result,
    select_texts,
    filter_to_ids,
    exclude_ids,
)
from tallyhouse.llm.fuse import FuseFilter
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize

KEYS_PER_FILTER = 1_000_000

_FILTER_SCHEMA = "shard long, shards long, seed long, segment_length long, slots binary"


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents, their digests, and one filter per shard of the digests."""

    texts: DataFrame
    digests: DataFrame
    filters: DataFrame

    @classmethod
    def seal(
        cls, docs: DataFrame, path: str, keys_per_filter: int = KEYS_PER_FILTER
    ) -> "Snapshot":
        """Write the documents' digests and filters to a new directory. Texts are not copied."""
        _compute_digests(select_texts(deduplicate_by_id(docs))).write.parquet(
            f"{path}/digests"
        )
        digests = docs.sparkSession.read.parquet(f"{path}/digests")
        _build_filters(digests, keys_per_filter).write.parquet(f"{path}/filters")
        return cls.open(docs, path)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> "Snapshot":
        """Load the snapshot of ``docs`` that ``seal`` wrote to ``path``."""
        read = docs.sparkSession.read.parquet
        return cls(select_texts(docs), read(f"{path}/digests"), read(f"{path}/filters"))

    def screen(self, buckets: DataFrame) -> DataFrame:
        """Filter materialized, distinct ``bucket`` values to those the snapshot may contain.

        Each filter is sent only to the tasks that probe its shard, which avoids a broadcast.
        """
        num_shards = self.filters.agg(F.max("shards")).first()[0] or 1
        tasks_per_shard = buckets.count() // (num_shards * KEYS_PER_FILTER) + 1
        last_task = lit(num_shards * tasks_per_shard - 1)
        tasks = explode(sequence("shard", last_task, lit(num_shards)))
        probe_keys = buckets.select(
            "bucket", pmod("bucket", last_task + 1).alias("task")
        )
        filters = self.filters.withColumn("task", tasks)
        cogrouped = probe_keys.groupBy("task").cogroup(filters.groupBy("task"))
        return cogrouped.applyInArrow(_probe_filters, "bucket long")


def find_batch_duplicates(batch: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Find duplicates within a new batch and against snapshots, which must share no ids with it.

    Returns the columns of ``find_exact_duplicates`` for every document in the batch, and for every
    snapshot document that one of them duplicates, since the new document may be the one kept.
    """
    return _find_batch_duplicates(select_texts(deduplicate_by_id(batch)), snapshots)


def find_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    The table is processed in ``batches`` batches, each checked against the snapshots of earlier
    ones. The number of batches does not affect the result.
    """
    return _deduplicate_in_batches(select_texts(deduplicate_by_id(docs)), batches)


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, with all their columns."""
    df = deduplicate_by_id(docs)
    return exclude_ids(
        df,
        hint_shuffle_hash(
            _deduplicate_in_batches(select_texts(df), batches).where("NOT kept")
        ),
    )


@leaves_only_its_result
def _deduplicate_in_batches(texts: DataFrame, batches: int) -> DataFrame:
    digests = materialize(_compute_digests(texts))
    snapshots, candidate_buckets = [], []
    for batch_index in range(batches):
        in_batch = pmod(xxhash64("doc_id"), batches) == batch_index
        batch_digests = digests.where(in_batch)
        candidate_buckets.append(_find_candidate_buckets(batch_digests, snapshots))
        if batch_index < batches - 1:
            filters = materialize(_build_filters(batch_digests, KEYS_PER_FILTER))
            snapshots.append(Snapshot(texts.where(in_batch), batch_digests, filters))
    candidates = texts.join(
        hint_shuffle_hash(
            _get_documents_in_buckets(digests, _union_all(candidate_buckets))
        ),
        "doc_id",
    )
    return _build_dedup_results(digests, _group_identical_texts(candidates))


@leaves_only_its_result
def _find_batch_duplicates(
    texts: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    batch_digests = materialize(_compute_digests(texts))
    digests = _union_all([batch_digests, *(snapshot.digests for snapshot in snapshots)])
    texts = _union_all([texts, *(snapshot.texts for snapshot in snapshots)])
    # Accurate size stats let Spark broadcast a small candidate set and not shuffle snapshot texts.
    candidates = materialize(
        _get_documents_in_buckets(
            digests, _find_candidate_buckets(batch_digests, snapshots)
        )
    )
    groups = materialize(_group_identical_texts(texts.join(candidates, "doc_id")))
    batch_groups = filter_to_ids(groups, batch_digests).groupBy("keep_id").count()
    affected_ids = (
        lookup(groups, batch_groups, ["keep_id"], spread_by="doc_id")
        .dropna()
        .select("doc_id")
    )
    return _build_dedup_results(
        filter_to_ids(digests, affected_ids.union(batch_digests.select("doc_id"))),
        groups,
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _normalise_text() -> Column:
    return reduce(lambda text, char: replace(text, lit(char)), WHITESPACE, col("text"))


def _bucket(sha256: str) -> Column:
    return xxhash64(sha256)


def _compute_digests(texts: DataFrame) -> DataFrame:
    sha256 = unhex(sha2(_normalise_text(), 256)).alias("sha256")
    return texts.select("doc_id", sha256).withColumn("bucket", _bucket("sha256"))


def _build_filters(digests: DataFrame, keys_per_filter: int) -> DataFrame:
    num_shards = digests.count() // keys_per_filter + 1

    def build_shard_filter(keys: pa.Table) -> pa.Table:
        fuse_filter = FuseFilter.build(keys["bucket"].to_numpy())
        row = {
            "shard": keys["shard"][0].as_py(),
            "shards": num_shards,
            **vars(fuse_filter),
        }
        return pa.Table.from_pylist([row | {"slots": fuse_filter.slots.tobytes()}])

    keys = (
        digests.select("bucket")
        .distinct()
        .withColumn("shard", pmod("bucket", num_shards))
    )
    return keys.groupBy("shard").applyInArrow(build_shard_filter, _FILTER_SCHEMA)


def _probe_filters(asked: pa.Table, filters: pa.Table) -> pa.Table:
    buckets = asked["bucket"].to_numpy()
    is_candidate = np.zeros(len(buckets), bool)
    for row in filters.to_pylist():
        slots = np.frombuffer(row["slots"], "<u2")
        is_candidate |= FuseFilter(
            row["seed"], row["segment_length"], slots
        ).may_contain(buckets)
    return pa.table({"bucket": buckets[is_candidate]})


def _find_candidate_buckets(
    batch_digests: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return the buckets that occur more than once in the batch or match a snapshot's filter."""
    buckets = materialize(batch_digests.groupBy("bucket").count())
    within_batch = buckets.where("count > 1").select("bucket")
    return _union_all(
        [within_batch, *(snapshot.screen(buckets) for snapshot in snapshots)]
    )


def _get_documents_in_buckets(digests: DataFrame, buckets: DataFrame) -> DataFrame:
    bucket_counts = materialize(buckets.groupBy("bucket").count())
    joined = lookup(
        digests.drop("sha256"), bucket_counts, ["bucket"], spread_by="doc_id"
    )
    return joined.dropna().drop("count")


def _group_identical_texts(candidates: DataFrame) -> DataFrame:
    """Group by bucket and normalised text, returning ``doc_id``, ``keep_id`` and ``group_size``."""
    n_chars = length("text").alias("n_chars")
    normalised = _normalise_text().alias("bytes")
    normalised_docs = materialize(
        candidates.select("doc_id", "bucket", n_chars, normalised)
    )
    groups = normalised_docs.groupBy("bucket", "bytes").agg(
        expr("min(struct(-n_chars, doc_id)).doc_id AS keep_id"),
        expr("count(*) AS group_size"),
    )
    joined = lookup(normalised_docs, groups, ["bucket", "bytes"], spread_by="doc_id")
    return joined.select("doc_id", "keep_id", "group_size")


def _build_dedup_results(digests: DataFrame, groups: DataFrame) -> DataFrame:
    return digests.join(groups, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "lower(hex(sha256)) AS text_sha256",
    )
