"""Compact MinHash fingerprints for estimating text similarity.

One-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification (Shrivastava, 2017),
keeping a few bits of each bin (Li and König, 2010). Uses only column expressions, with no shuffle
or Python UDFs.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import WHITESPACE, let

_DIRECT_PROBES = 16


@dataclass(frozen=True)
class Fingerprinter:
    """MinHash over ``shingle_words``-word shingles, keeping the low ``bits`` bits of ``bins`` bins.

    Words are split on ASCII whitespace and are case-sensitive. A text shorter than a shingle counts
    as one shingle. So do null, empty and blank texts, which all have the same fingerprint.
    """

    bins: int = 128
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.bins.bit_count() != 1:
            raise ValueError(
                "Bins and bits must be powers of two, with 16 bits at most"
            )
        if self.bins * self.bits < 64 or self.shingle_words < 1:
            raise ValueError(
                "A fingerprint needs 64 bits, and a shingle one word, at least"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a whole text as an array of ``bins * bits / 64`` longs."""
        tokens = split(coalesce(text.cast("string"), lit("")), f"[{WHITESPACE}]")
        hashes = let(array_remove(tokens, ""), self._shingle_hashes)
        minima = let(sort_array(hashes), self._least_of_each_bin)
        return let(let(minima, self._densified), self._packed)

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles from their fingerprints.

        Corrects for bins with different minima colliding with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def add_differing_bins(count: Column, difference: Column) -> Column:
            shifted = (
                shiftrightunsigned(difference, shift) for shift in range(self.bits)
            )
            any_bit = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return count + bit_count(any_bit.bitwiseAND(low_bit_mask))

        differences = zip_with(left, right, lambda a, b: a.bitwiseXOR(b))
        match_rate = 1 - aggregate(differences, lit(0), add_differing_bins) / self.bins
        collision_prob = 0.5**self.bits
        estimate = (match_rate - collision_prob) / (1 - collision_prob)
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts, lambda i: xxhash64(F.slice(words, i, self.shingle_words))
        )

    def _bin(self, hashed: Column) -> Column:
        """Assign a bin from the leading bits, so that sorting hashes groups them by bin."""
        return (
            shiftright(hashed, 65 - self.bins.bit_length()).cast("int") + self.bins // 2
        )

    def _least_of_each_bin(self, sorted_hashes: Column) -> Column:
        def is_first_in_bin(hashed: Column, index: Column) -> Column:
            return ~self._bin(hashed).eqNullSafe(
                self._bin(get(sorted_hashes, index - 1))
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its probe sequence.

        Each bin has its own random probe sequence, shared by all texts. The first few probes are
        tried directly. The rest are ranked by a hash of the two bins, which avoids a long search
        when few bins are filled. Copied values are rehashed with their new bin, so that copies of
        one value do not produce correlated collisions.
        """
        bin_indices = sequence(lit(0), lit(self.bins - 1))

        def get_fill_value(sparse: Column, empty_bin: Column) -> Column:
            probes = (
                pmod(F.hash(empty_bin, lit(n)), self.bins)
                for n in range(_DIRECT_PROBES)
            )
            ranked = transform(
                minima,
                lambda x: struct(xxhash64(empty_bin, self._bin(x)), x.alias("x")),
            )
            source_hash = coalesce(
                *(get(sparse, probe) for probe in probes), array_min(ranked)["x"]
            )
            return xxhash64(source_hash, empty_bin)

        def fill_empty_bins(sparse: Column) -> Column:
            return transform(
                sparse, lambda x, i: coalesce(x, get_fill_value(sparse, i))
            )

        by_bin = map_from_arrays(transform(minima, self._bin), minima)
        return let(
            let(by_bin, lambda bin_map: transform(bin_indices, lambda i: bin_map[i])),
            fill_empty_bins,
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_long)),
            lambda i: aggregate(
                F.slice(values, i, bins_per_long), lit(0).cast("long"), append_bits
            ),
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter | None = None
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` to every row, replacing any column of that name."""
    return docs.withColumn(
        "fingerprint", (fingerprinter or Fingerprinter()).fingerprint(col("text"))
    )


def as_hex(fingerprint: Column) -> Column:
    digits = transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0"))
    return lower(array_join(digits, ""))
