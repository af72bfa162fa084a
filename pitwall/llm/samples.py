"""Choosing rows for training and holding others out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def fold(key: Column, folds: int) -> Column:
    """Fold 0..folds-1 of a row: the CRC-32 of its key as text, modulo ``folds``. A NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def sample_per_class(rows: DataFrame, label: str, by: list[str], size: int) -> DataFrame:
    """At most ``size`` rows of each class, drawn by a hash of columns ``by``, the same on every run.

    Rows of a class that are equal in ``by`` count as one. Hashes are thinned by class before any
    are ranked, and only the chosen ones are joined with their rows, so no task sorts a whole class.
    """
    drawn = rows.withColumn("_draw", F.xxhash64(*by))
    hashes = drawn.select(label, "_draw")
    counts = F.broadcast(hashes.groupBy(label).agg(F.approx_count_distinct("_draw").alias("count")))  # one row per class
    share = F.least(F.lit(1.0), (2 * size + 100) / F.col("count"))
    place = F.shiftrightunsigned("_draw", 11) / F.lit(float(2**53))
    thinned = hashes.join(counts, label).where(place < share).select(label, "_draw").distinct()
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_draw"))
    chosen = thinned.withColumn("_rank", rank).where(F.col("_rank") <= size).drop("_rank")
    return drawn.join(F.broadcast(chosen), [label, "_draw"]).dropDuplicates([label, "_draw"]).select(*rows.columns)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
