"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.scratch import materialize

_CHUNK = 128


def find_one_edit_pairs(forms_df: DataFrame) -> DataFrame:
    """Find all row pairs whose ``form`` differs by one inserted, deleted or substituted code point.

    ``forms_df`` must be materialized and have one row per form. The result holds the two rows as
    structs ``a`` and ``b``, where ``a`` has the form that sorts first.

    Each form is expanded into its deletion variants: the strings left by deleting one code point.
    Two forms differ by a substitution if they share a variant at the same position, and by an
    insertion if one is a variant of the other. The joins therefore match only true pairs, and
    shuffle hashes rather than strings. The alphabet size bounds how many forms can share a variant.
    """
    # Repartition because the input is so small that Spark would hash it in very few tasks.
    num_partitions = max(
        forms_df.sparkSession.sparkContext.defaultParallelism,
        len(forms_df.inputFiles()),
    )
    variants_df = materialize(
        _deletion_hashes(forms_df.repartition(num_partitions, "form"))
        .withColumn("sharers", count("*").over(Window.partitionBy("rest")))
        .where("sharers > 1")
    )
    other_variants_df = variants_df.selectExpr("id AS other", "place", "rest")
    substitutions_df = variants_df.join(other_variants_df, ["place", "rest"]).where(
        "id < other"
    )
    deletions_df = variants_df.where("place > 0").join(
        other_variants_df.where("place = 0").drop("place"), "rest"
    )
    # Verify candidate pairs against the original strings to rule out hash collisions.
    x_variant, y_variant = (
        f"overlay({side}.form PLACING '' FROM place FOR 1)" for side in "xy"
    )
    return (
        substitutions_df.unionByName(deletions_df)
        .groupBy("id", "other")
        .agg(F.min("place").alias("place"))
        .join(forms_df.selectExpr("xxhash64(form) AS id", "struct(*) AS x"), "id")
        .join(forms_df.selectExpr("xxhash64(form) AS other", "struct(*) AS y"), "other")
        .where(f"{x_variant} IN (y.form, {y_variant})")
        .selectExpr("IF(x.form < y.form, x, y) AS a", "IF(x.form < y.form, y, x) AS b")
    )


def _deletion_hashes(forms_df: DataFrame) -> DataFrame:
    """Return each deletion variant's hash (``rest``) and deleted position (``place``).

    Position 0 represents the unmodified form. A string's hash is the XOR of the hashes of its
    indexed chunks. A deletion leaves earlier chunks unchanged and shifts later ones by one code
    point, so only one chunk is rehashed per position.
    """

    def hash_sql(chunk_index: str, text: str) -> str:
        return f"IF({text} = '', 0, xxhash64({chunk_index}, {text}))"

    def chunk_hashes_sql(offset: int) -> str:
        text = f"substr(form, c * {_CHUNK} + 1 + {offset}, {_CHUNK})"
        return f"transform(sequence(0, (length(form) - 1) DIV {_CHUNK}), c -> {hash_sql('c', text)})"

    def xor_sql(hashes: str) -> str:
        return f"aggregate({hashes}, 0L, (so_far, next) -> so_far ^ next)"

    chunks_sql = f"""inline(transform(kept, (_, c) -> struct(
        bigint(c) AS chunk,
        substr(form, c * {_CHUNK} + 1, {_CHUNK} + 1) AS text,
        {xor_sql("slice(kept, 1, c) || slice(shifted, c + 2, size(shifted))")} AS others
    )))"""
    positions_sql = (
        f"explode(sequence(int(chunk > 0), least(length(text), {_CHUNK}))) AS at"
    )
    return (
        forms_df.selectExpr(
            "form",
            f"{chunk_hashes_sql(0)} AS kept",
            f"{chunk_hashes_sql(1)} AS shifted",
        )
        .selectExpr("*", "xxhash64(form) AS id", f"{xor_sql('kept')} AS whole")
        .selectExpr("id", "whole", chunks_sql)
        .selectExpr("*", positions_sql)
        .selectExpr("*", "left(text, at - 1) || substr(text, at + 1) AS edited")
        .selectExpr(
            "id",
            f"chunk * {_CHUNK} + at AS place",
            f"IF(at = 0, whole, others ^ {hash_sql('chunk', 'edited')}) AS rest",
        )
    )
