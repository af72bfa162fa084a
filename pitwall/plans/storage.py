"""Storage jobs: the entries table as an exchange CSV and as a catalog table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.plans.collection import entries as build_entries_table
from pitwall.session import scratch_path
from pitwall.sources.files import read_csv, write_csv, write_table
from pitwall.sources.schemas import ENTRIES

CSV_COLUMNS = ("series_id", "year", "race_name", "driver_abbreviation", "team_name",
               "finish_position", "avg_lap_time")


def entries_schema(columns: Sequence[str]) -> StructType:
    """The entries schema restricted to ``columns``, in that order."""
    return StructType([ENTRIES[c] for c in columns])


def entries_csv_round_trip(spark: SparkSession, root: str, columns: Sequence[str] = CSV_COLUMNS,
                           path: str | None = None) -> DataFrame:
    """Write the entries table as a headered CSV (projected to ``columns``),
    replacing any earlier file, and read it back with the declared types."""
    path = path or scratch_path(spark, "entries-csv")
    write_csv(build_entries_table(spark, root), path, list(columns))
    return read_csv(spark, path, schema=entries_schema(columns))


def write_entries_table(spark: SparkSession, root: str, mode: str = "replace",
                        name: str = "pitwall_entries", path: str | None = None) -> DataFrame:
    """Save the entries table as the catalog table ``name`` (replacing it or
    appending to it) and read the table back. ``path`` places the table's
    files; by default they go under the checkpoint folder."""
    df = build_entries_table(spark, root)
    if path is None and mode == "replace":
        path = scratch_path(spark, name)
    writer_df = df
    if path is not None:
        writer_df.write.mode("overwrite" if mode == "replace" else "append").option("path", path).saveAsTable(name)
    else:
        write_table(writer_df, name, mode)
    return spark.table(name).select("series_id", "year", "race_name", "driver_abbreviation", "points_scored")
