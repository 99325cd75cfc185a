"""Exact order statistics per group without gathering a group in one task.

``percentile_disc`` keeps every value of a group in one aggregation
buffer, which fails when a group (a day, a hot location) is very large.
Here the k-th smallest value is found in two passes: a histogram over
coarse, order-preserving buckets locates the bucket that holds rank k,
then only the rows of that bucket are counted by exact value. Both passes
are partial aggregations; the windows run over bucket and value
histograms, whose sizes are bounded by the bucket count and by the number
of distinct values inside one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def log_bucket(x: Column, bits: int = 10) -> Column:
    """Order-preserving bucket of a double: sign, binary exponent and the
    top ``bits`` bits of the mantissa, so a bucket spans a relative width
    of 2^-bits. Zero and the infinities have their own buckets; NaN must be filtered out first."""
    a = F.abs(x)
    e = F.floor(F.log2(a))
    m = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(float(2**bits)))
    mag = (e + F.lit(1100.0)) * F.lit(float(2**bits)) + F.least(m, F.lit(float(2**bits - 1)))
    beyond = F.lit(4000 * 2**bits)
    return (
        F.when(x == 0, F.lit(0))
        .when(a == float("inf"), F.when(x > 0, beyond).otherwise(-beyond))
        .when(x > 0, mag.cast("long") + F.lit(1))
        .otherwise(-(mag.cast("long") + F.lit(1)))
    )


def nearest_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: dict[str, tuple[int, int]],
    bucket: Column | None = None,
) -> DataFrame:
    """Per group, for each named quantile ``num/den``: the smallest value
    with at least ``num/den`` of the group's values at or below it (rank
    ``ceil(n * num / den)``, at least 1). Null values are ignored. Returns
    one row per group with one column per quantile name."""
    g = list(group)
    b = log_bucket(F.col(value)) if bucket is None else bucket
    rows = df.filter(F.col(value).isNotNull()).select(*g, F.col(value).alias("_x"), b.alias("_b"))
    hist = rows.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy("_b")
    cum = hist.select(
        *g,
        "_b",
        "_c",
        F.sum("_c").over(w).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*g)).alias("_n"),
    )
    targets = None
    for name, (num, den) in quantiles.items():
        k = F.greatest(F.lit(1).cast("long"), F.expr(f"(_n * {num} + {den - 1}) div {den}"))
        t = cum.filter((F.col("_cum") - F.col("_c") < k) & (k <= F.col("_cum"))).select(
            *g, "_b", F.lit(name).alias("_q"), (k - (F.col("_cum") - F.col("_c"))).alias("_k")
        )
        targets = t if targets is None else targets.unionByName(t)
    picked = rows.join(targets, [*g, "_b"], "inner")
    vals = picked.groupBy(*g, "_q", "_k", "_x").agg(F.count(F.lit(1)).alias("_c"))
    wv = Window.partitionBy(*g, "_q").orderBy("_x")
    ranked = vals.select(*g, "_q", "_k", "_x", "_c", F.sum("_c").over(wv).alias("_cum"))
    hit = ranked.filter((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
    return hit.groupBy(*g).pivot("_q", list(quantiles)).agg(F.first("_x"))
