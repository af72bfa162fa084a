"""Incremental ingestion: keep the stored entries table current as races land.

Landing announcements (manifests) are read as a file stream. Each micro-batch
names races; their entries are rebuilt from every raw row of those events and
replace the races in the stored table, rewriting only the (series, season)
partitions involved. The feature table is then brought up to date: a new result
changes season progress, encodings and circuit statistics of older rows too, but
only within its championship, so just the championships of the batch are
recomputed and rewritten.

Progress lives in the stream's checkpoint. Replacing a race is idempotent, so
a micro-batch that is re-run after a failure or restart leaves the same table,
and repeated, late or out-of-order announcements are harmless. No watermark is
used: a correction of any age must still be applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.collect import assemble_entries
from pitwall.operators.features import fill_means, unfilled_features
from pitwall.operators.maintain import replace_stored_races
from pitwall.session import materialize, scratch_path
from pitwall.sources.files import empty_partitions, read_entries, write_entries
from pitwall.sources.schemas import ENTRIES, ENTRIES_COLUMNS, FEATURE_COLUMNS, RACE_MANIFESTS
from pitwall.sources.tables import RaceFeeds, read_feeds, table_path


def _fs_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def landed_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows landing under ``path`` as a Parquet file stream.

    A landing folder is watched as a whole; a single landed file is watched
    through its folder, restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def feeds_for_events(feeds: RaceFeeds, events: DataFrame) -> RaceFeeds:
    """The feeds restricted to the given event ids. Their range is a literal
    filter on every scan, so that files and row groups outside it are skipped."""
    ids = events.select("event_id").distinct()
    low, high = events.agg(F.min("event_id"), F.max("event_id")).first()
    if low is not None:
        inside = F.col("event_id").between(low, high)
        feeds = RaceFeeds(feeds.events.filter(inside), feeds.results.filter(inside),
                          feeds.laps.filter(inside), feeds.weather.filter(inside))
    return RaceFeeds(
        events=feeds.events.join(ids, on="event_id", how="left_semi"),
        results=feeds.results.join(ids, on="event_id", how="left_semi"),
        laps=feeds.laps.join(ids, on="event_id", how="left_semi"),
        weather=feeds.weather.join(ids, on="event_id", how="left_semi"),
    )


def refresh_features(spark: SparkSession, entries_path: str, features_path: str, series: DataFrame) -> None:
    """Recompute the stored features of the championships in ``series`` from the stored entries.

    Each championship is a partition of its own and is replaced as a whole, so
    a reader meets either its old or its new features."""
    series = series.select("series_id").distinct()
    stored = read_entries(spark, entries_path)
    fresh = materialize(unfilled_features(stored.join(series, on="series_id", how="left_semi")), "features-refresh")
    if path_exists(spark, features_path):
        held = spark.read.parquet(features_path).select(F.col("series_id").cast("bigint")).distinct()
        gone = series.join(fresh, on="series_id", how="left_anti").join(held, on="series_id", how="left_semi")
        empty_partitions(fresh, features_path, gone, ["series_id"])
    if fresh.limit(1).count():
        (fresh.repartitionByRange("series_id", "driver_abbreviation").write.partitionBy("series_id")
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(features_path))


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    """The stored feature table. Gaps that take a column mean are filled here,
    because every landed race moves the means of the whole table."""
    stored = spark.read.parquet(features_path).withColumn("series_id", F.col("series_id").cast("bigint"))
    return fill_means(stored.select(*ENTRIES_COLUMNS, *FEATURE_COLUMNS))


def apply_landed_races(spark: SparkSession, manifests: DataFrame, feeds: RaceFeeds,
                       entries_path: str, features_path: str | None = None) -> None:
    """Rebuild the announced races and replace them in the stored table,
    then bring the stored features of their championships up to date. An
    announced race that now gives no rows loses its stored ones."""
    sub = feeds_for_events(feeds, manifests)
    rebuilt = assemble_entries(sub.events, sub.results, sub.laps, sub.weather)
    races = materialize(sub.events.select("series_id", "year", F.col("event_name").alias("race_name")), "landed-races")
    if path_exists(spark, entries_path):
        replace_stored_races(spark, entries_path, rebuilt, races)
    else:
        write_entries(rebuilt, entries_path)
    if features_path:
        refresh_features(spark, entries_path, features_path, races)


def start_ingest(spark: SparkSession, root: str, entries_path: str, checkpoint: str,
                 features_path: str | None = None, manifests_path: str | None = None,
                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the ingestion stream and return the running query.

    ``manifests_path`` (default: the manifests table under ``root``) is read as
    a Parquet file stream; with ``available_now`` the stream drains what has
    landed and stops.
    """
    manifests = landed_stream(spark, manifests_path or table_path(root, RACE_MANIFESTS.name),
                              RACE_MANIFESTS.schema, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select("event_id").filter(F.col("event_id").isNotNull()).distinct()
        # the feeds are opened anew: an opened table does not see files that land later
        session = batch.sparkSession
        apply_landed_races(session, landed, read_feeds(session, root), entries_path, features_path)

    writer = (manifests.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint)
              .queryName(f"pitwall_ingest_{abs(hash(entries_path)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_race_updates(spark: SparkSession, root: str, entries_path: str | None = None,
                        checkpoint: str | None = None, features_path: str | None = None) -> DataFrame:
    """Drain the landed manifests into the stored entries table and return
    it. Paths default to fresh folders under the checkpoint directory."""
    entries_path = entries_path or scratch_path(spark, "entries-live")
    checkpoint = checkpoint or scratch_path(spark, "ingest-checkpoint")
    features_path = features_path or scratch_path(spark, "features-live")
    query = start_ingest(spark, root, entries_path, checkpoint, features_path)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if not path_exists(spark, entries_path):
        return spark.createDataFrame([], ENTRIES)
    return read_entries(spark, entries_path)
