"""Landing raw yearly load files as columnar data, once per file.

Each source_file is one yearly file. A file is landed with the allowed
columns (plus area_id and region), partitioned by year, and recorded in a
manifest; files already in the manifest are skipped. Landed rows carry the
write_id of their landing, and readers take a file's rows only from the
write its manifest entry names, so a run stopped between the data write and
the manifest write never shows a file twice: the rerun lands it again under a
new write_id and only that copy is visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.operators.readings import ALLOWED_COLUMNS
from loadsight.session import written_once
from loadsight.sources.tables import SCHEMAS, read_if_stored, read_or_empty

REQUIRED_COLUMNS = ALLOWED_COLUMNS


def read_years(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read yearly load files (in year order) with the declared schema as one table (a UNION ALL)."""
    return spark.read.schema(SCHEMAS["load_readings"]).parquet(*sorted(paths))


def require_columns(columns: list[str]) -> None:
    """Raise an error that names the required columns which ``columns`` lacks."""
    missing = [c for c in REQUIRED_COLUMNS if c not in columns]
    if missing:
        raise ValueError(f"load files lack required columns: {missing}")


def file_report(raw: DataFrame) -> DataFrame:
    """Per source_file: area_id, year, rows (repeats included) and null cells over the allowed columns."""
    require_columns(raw.columns)
    nulls = sum((F.col(c).isNull().cast("long") for c in ALLOWED_COLUMNS), F.lit(0).cast("long"))
    return raw.groupBy("source_file").agg(
        F.min("area_id").alias("area_id"), F.year(F.min("Date")).alias("year"),
        F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_cells"))


def landed_rows(spark: SparkSession, landing_dir: str) -> DataFrame | None:
    """Rows of every landed file, exactly one copy per file."""
    data, manifest = read_if_stored(spark, f"{landing_dir}/data"), read_if_stored(spark, f"{landing_dir}/manifest")
    if data is None or manifest is None:
        return None
    visible = data.join(manifest.select("source_file", "write_id"), ["source_file", "write_id"], "left_semi")
    return visible.select(*ALLOWED_COLUMNS, "area_id", "region", "source_file", "year")


def incomplete_files(raw: DataFrame) -> DataFrame:
    """The ``source_file`` values whose stored file lacks a required column.

    Read with the declared schema, such a column is null in every row. So only
    files with a wholly null column have their own schema looked at.
    """
    spark = raw.sparkSession
    filled = raw.groupBy(F.col("_metadata.file_path").alias("path")).agg(*[F.count(c).alias(c) for c in REQUIRED_COLUMNS])
    suspects = filled.where(F.least(*REQUIRED_COLUMNS) == 0).select("path").collect()
    lacking = [(x.path,) for x in suspects if not set(REQUIRED_COLUMNS) <= set(spark.read.parquet(x.path).columns)]
    paths = spark.createDataFrame(lacking, "path string")
    return (raw.select("source_file", F.col("_metadata.file_path").alias("path")).distinct()
            .join(paths, "path", "left_semi").select("source_file").distinct())


def ingest_load_history(raw: DataFrame, landing_dir: str, rejected: DataFrame | None = None) -> DataFrame:
    """Land every file not yet in the manifest; report each file as 'landed', 'skipped' or 'rejected'.

    ``rejected`` names the files (``source_file``) that must not be landed. Files
    with no rows cannot occur in a row table.
    """
    spark = raw.sparkSession
    report = file_report(raw)
    manifest = read_or_empty(spark, f"{landing_dir}/manifest", "source_file string")
    bad = spark.createDataFrame([], "source_file string") if rejected is None else rejected
    known = written_once(manifest.select("source_file", F.lit("skipped").alias("known"))
                         .union(bad.select("source_file", F.lit("rejected"))), "known-files")
    new_files = report.join(known, "source_file", "left_anti")
    write_id = uuid.uuid4().hex
    landed = raw.join(new_files.select("source_file"), "source_file", "left_semi").select(
        *ALLOWED_COLUMNS, "area_id", "region", "source_file", F.year("Date").alias("year"),
        F.lit(write_id).alias("write_id"))
    landed.write.mode("append").partitionBy("year").parquet(f"{landing_dir}/data")
    new_files.withColumn("write_id", F.lit(write_id)).write.mode("append").parquet(f"{landing_dir}/manifest")
    return report.join(known, "source_file", "left").select(
        "source_file", "area_id", "year", "rows", "null_cells", F.coalesce("known", F.lit("landed")).alias("status"))
