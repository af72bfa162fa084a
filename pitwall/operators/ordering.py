"""Running totals along a global order without a single-partition window.

A window with no partition key moves every row into one task. Instead the
rows are range-partitioned on the order into buckets, each bucket computes its
own running sums, and each bucket's starting offset comes from the totals of
the buckets before it (one row per bucket, so that step stays small however
large the input is). Range partitioning keeps rows with equal order keys in one
bucket, so ties are never split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import materialize


def running_totals(df: DataFrame, order: Sequence[Column], values: Sequence[str],
                   group: Sequence[str] = (), buckets: int | None = None,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><v>``: the sum of ``v`` over all rows of the same
    ``group`` up to and including the current row in ``order``.

    ``buckets`` defaults to the session's shuffle partition count. The
    bucketed rows are written under the checkpoint folder so that the bucket
    of every row is fixed before the two passes (local sums and bucket totals)
    read it.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    ranged = materialize(df.repartitionByRange(buckets, *[F.col(g) for g in group], *order)
                         .withColumn("_bucket", F.spark_partition_id()), "running-totals")
    local_w = (Window.partitionBy(*group, "_bucket").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged
    for v in values:
        local = local.withColumn(f"_local_{v}", F.sum(v).over(local_w))
    totals = ranged.groupBy(*group, "_bucket").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    before = (Window.partitionBy(*group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group, "_bucket", *[
        F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_offset_{v}") for v in values])
    joined = local.join(offsets, on=[*group, "_bucket"], how="inner")
    out = joined
    for v in values:
        out = out.withColumn(prefix + v, F.col(f"_local_{v}") + F.col(f"_offset_{v}"))
    return out.drop("_bucket", *[f"_local_{v}" for v in values], *[f"_offset_{v}" for v in values])


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      buckets: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... along ``order`` (which must be a total order)."""
    numbered = running_totals(df.withColumn("_one", F.lit(1).cast("bigint")), order, ["_one"],
                              buckets=buckets, prefix="_rn")
    return numbered.withColumnRenamed("_rn_one", name).drop("_one")


def exact_medians(df: DataFrame, cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """One row per column of ``cols`` that has a non-NULL value: ``column``
    and ``median``, the exact median interpolated between the two middle
    values when the count is even.

    No task holds a whole column: values are counted per distinct value (a
    partial aggregate, so a value repeated across the table is combined in
    each input task), the distinct values of every column are numbered in
    one range-bucketed running count, and only the one or two rows at the
    middle positions of each column are kept.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(c).cast("double").alias("value")) for c in cols]))
    values = (df.select(pairs.alias("_kv")).select("_kv.column", "_kv.value")
              .filter(F.col("value").isNotNull()))
    counts = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(counts, [F.col("value")], ["n"], group=["column"], buckets=buckets)
    # One row per input column, so broadcasting the totals is bounded by ``cols``.
    totals = counts.groupBy("column").agg(F.sum("n").alias("_total"))
    # Positions (1-based) of the two middle values: equal when the count is odd.
    located = (cum.join(F.broadcast(totals), on="column", how="inner")
               .withColumn("_lo", F.floor((F.col("_total") + 1) / 2))
               .withColumn("_hi", F.floor(F.col("_total") / 2) + 1)
               .withColumn("_first", F.col("cum_n") - F.col("n") + 1))

    def covers(pos: str):
        return (F.col("_first") <= F.col(pos)) & (F.col(pos) <= F.col("cum_n"))

    middle = located.filter(covers("_lo") | covers("_hi"))
    return middle.groupBy("column").agg(
        ((F.max(F.when(covers("_lo"), F.col("value")))
          + F.max(F.when(covers("_hi"), F.col("value")))) / 2.0).alias("median"))
