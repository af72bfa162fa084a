"""Sinks and file formats: CSV exchange files, catalog tables and the
partitioned entries store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pitwall.sources.schemas import ENTRIES

# Entries are stored partitioned by championship and season: a race update
# rewrites only the (series, season) partitions it touches.
ENTRIES_PARTITIONS = ["series_id", "year"]


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write a headered CSV folder at ``path``, replacing any earlier one.

    ``columns`` projects and orders the output. Timestamps are written in ISO
    form without a zone so that they read back as the same wall-clock time.
    Texts keep edge spaces and line breaks. CSV cannot tell an empty text from
    NULL, so one is written as a backslash, and texts that begin with a
    backslash get another.
    """
    out = df.select(*columns) if columns else df
    out = out.select(*[_marked(f) for f in out.schema.fields])
    (out.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", 2_000_000)
        .csv(path))


def _marked(field) -> Column:
    c = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, StringType):
        return c
    return F.when((c == "") | c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c).alias(field.name)


def _unmarked(field) -> Column:
    c = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, StringType):
        return c
    return F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c).alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             missing_ok: bool = False) -> DataFrame:
    """Read a headered CSV.

    With ``schema`` the columns are typed by the declaration (the header must
    name them in order); without it types are inferred. With ``missing_ok``, a
    path that does not exist gives an empty table of ``schema`` instead of an
    error. Texts are read as :func:`write_csv` marks them.
    """
    reader = (spark.read.option("header", True)
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
              .option("escape", '"')
              .option("multiLine", True)
              .option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    try:
        df = reader.csv(path)
        return df.select(*[_unmarked(f) for f in df.schema.fields])
    except AnalysisException as exc:
        if missing_ok and exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema or StructType([]))
        raise


def write_table(df: DataFrame, name: str, mode: str = "replace") -> None:
    """Save ``df`` as a catalog table, replacing it or appending to it."""
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    df.write.mode("overwrite" if mode == "replace" else "append").saveAsTable(name)


def write_entries(df: DataFrame, path: str, overwrite_partitions: bool = False) -> None:
    """Write an entries table as Parquet partitioned by series and season.

    With ``overwrite_partitions`` only the (series, season) partitions present
    in ``df`` are replaced (dynamic partition overwrite); otherwise the whole
    folder is replaced. Rows are range-partitioned on the full entry key, so a
    season holding a large share of the rows is still spread over many write
    tasks, and each file is sorted by race and driver so that race-level reads
    skip row groups.
    """
    key = [*ENTRIES_PARTITIONS, "race_name", "driver_abbreviation"]
    writer = (df.select(*[f.name for f in ENTRIES.fields if f.name in df.columns])
              .repartitionByRange(*key)
              .sortWithinPartitions(*key)
              .write.partitionBy(*ENTRIES_PARTITIONS))
    if overwrite_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path)


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read an entries table written by :func:`write_entries`, in column order."""
    df = spark.read.schema(ENTRIES).parquet(path)
    return df.select(*[f.name for f in ENTRIES.fields])


def empty_partitions(df: DataFrame, path: str, partitions: DataFrame, by: Sequence[str]) -> None:
    """Leave no rows in the given partitions (rows of the columns ``by``) of the
    table at ``path``, whose other columns are those of ``df``.

    A dynamic overwrite replaces only partitions that get rows; one that loses
    all of its rows has to be overwritten by name.
    """
    none = df.drop(*by).limit(0)
    for row in partitions.select(*by).distinct().collect():
        none.write.mode("overwrite").parquet("/".join([path.rstrip("/"), *[f"{c}={row[c]}" for c in by]]))
