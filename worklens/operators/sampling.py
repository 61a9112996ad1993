"""Reproducible stratified sampling of classified work items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.session import stored

_TWO_63 = float(2 ** 63)


def sample_key(seed: int, *cols):
    """A uniform number in [0, 1) that depends only on the seed and the row's
    identity, not on partitioning, so the same rows are drawn on any cluster."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.abs(h.cast("double")) / F.lit(_TWO_63)


def stratified_category_sample(classified: DataFrame, fraction: float = 0.01, seed: int = 17,
                               identity=("source_file", "source_row")) -> DataFrame:
    """About ``fraction`` of the rows of every category, reproducibly.

    Each row is kept when its hash key falls below ``fraction``; the row with
    the smallest key of each category is always kept, so a small category is
    never missing from the review.  Adds ``sample_key``.
    """
    keyed = classified.withColumn("sample_key", sample_key(seed, *identity))
    # One row per category, stored first: Spark then knows how small it is and moves no other rows.
    firsts = stored(keyed.groupBy("category").agg(F.min("sample_key").alias("_first")), "first-samples")
    joined = keyed.join(firsts, "category")
    return (joined.filter((F.col("sample_key") < F.lit(fraction))
                          | (F.col("sample_key") == F.col("_first")))
            .select(*classified.columns, "sample_key"))
