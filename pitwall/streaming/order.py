"""The running order of every race, kept current while laps arrive.

Each micro-batch is reduced to one row per driver and race and merged into a stored table, of which
only the seasons that the batch touches are rewritten. A row keeps the latest lap, the fastest time and the
numbers of the timed laps, so merging a lap again changes nothing: repeated and late laps, and
batches run again after a stop, leave the same table. No watermark is used, so no lap is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_seconds
from pitwall.operators.collect import completed_races
from pitwall.session import materialize, scratch_path
from pitwall.sources.schemas import LAPS
from pitwall.sources.tables import read_schedule, table_path
from pitwall.streaming.ingest import landed_stream, path_exists

SEASON = ["series_id", "year"]
STATE = ("event_id bigint, driver string, last struct<lap_number: int, start: timestamp_ntz>, fastest_ms bigint, "
         "timed array<int>, series_id bigint, year int")


def merged(progress: DataFrame) -> DataFrame:
    """One row per driver and race from several that each cover some of the laps."""
    return progress.groupBy("event_id", "driver").agg(
        F.max("last").alias("last"), F.min("fastest_ms").alias("fastest_ms"),
        F.array_distinct(F.flatten(F.collect_list("timed"))).alias("timed"), F.min("series_id").alias("series_id"), F.min("year").alias("year"))


def take_in_laps(spark: SparkSession, laps: DataFrame, path: str) -> None:
    """Merge newly landed laps into the progress stored at ``path``."""
    timed = F.when(F.col("lap_time_ms").isNotNull(), F.col("lap_number"))
    new = laps.groupBy("event_id", "driver").agg(
        F.max(F.struct("lap_number", F.col("lap_start_time").alias("start"))).alias("last"), F.min("lap_time_ms").alias("fastest_ms"),
        F.collect_set(timed).alias("timed"), F.min("series_id").alias("series_id"), F.min("year").alias("year"))
    new = materialize(new, "landed-laps")
    if path_exists(spark, path):
        touched = spark.read.schema(STATE).parquet(path).join(new.select(*SEASON).distinct(), SEASON, "left_semi")
        new = materialize(merged(touched.unionByName(new)), "race-progress")
    new.repartitionByRange(*SEASON, "event_id").write.partitionBy(*SEASON).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def race_order(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """The order of every race from the progress stored at ``path``: most laps first, then who started the last one first."""
    progress = spark.read.schema(STATE).parquet(path).join(completed_races(events).select("event_id"), "event_id", "left_semi")
    order = Window.partitionBy("event_id").orderBy(F.desc("last.lap_number"), "last.start", "driver")
    return progress.select("event_id", "driver", F.row_number().over(order).alias("race_position"), F.col("last.lap_number").alias("last_lap"),
                           F.col("last.start").alias("last_lap_start"), lap_seconds("fastest_ms").alias("fastest_lap_seconds"),
                           F.size("timed").cast("bigint").alias("timed_laps"))


def start_order(spark: SparkSession, root: str, path: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start following the laps that land under ``root`` and return the running query. :func:`race_order`
    reads the order at any time."""
    laps = landed_stream(spark, table_path(root, LAPS.name), LAPS.schema, max_files_per_trigger)
    writer = laps.writeStream.foreachBatch(lambda batch, _: take_in_laps(batch.sparkSession, batch, path)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def live_race_order(spark: SparkSession, root: str, path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Drain the landed laps and return the order of every race. Paths default to fresh folders under the checkpoint directory."""
    path, checkpoint = path or scratch_path(spark, "race-progress"), checkpoint or scratch_path(spark, "order-checkpoint")
    start_order(spark, root, path, checkpoint).awaitTermination()
    return race_order(spark, read_schedule(spark, root), path)
