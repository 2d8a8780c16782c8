"""Faults in load files stop the job: a missing column, and an hour without a digit among implausible loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loadsight.plans import readings
from loadsight.sources import landing
from loadsight.sources.tables import read_table

from .conftest import tables_dir


def test_missing_column_is_rejected(spark, tmp_path):
    raw = read_table(spark, tables_dir("sf0.001"), "load_readings")
    raw.drop("Dew_Point").write.parquet(str(tmp_path / "load_readings.parquet"))
    with pytest.raises(ValueError, match="Dew_Point"):
        readings.ingest_load_history(spark, str(tmp_path), str(tmp_path / "landing"))


def test_bad_hour_is_seen_in_a_file_without_plausible_loads(spark, tmp_path):
    raw = read_table(spark, tables_dir("sf0.001"), "load_readings").limit(50)
    # Hours without a digit, made up for the test, in a file that a load filter would skip.
    bad = raw.withColumn("Hr_End", F.lit("x")).withColumn("System_Load", F.lit(1.0))
    bad.coalesce(1).write.parquet(str(tmp_path / "load_readings.parquet"))
    with pytest.raises(Exception, match="without any digit"):
        readings.clean_load_history(spark, str(tmp_path)).collect()


def test_only_the_files_without_a_column_are_rejected(spark, tmp_path):
    raw = read_table(spark, tables_dir("sf0.001"), "load_readings")
    lacking = raw.agg(F.min("source_file")).first()[0]
    target = str(tmp_path / "load_readings.parquet")
    # A later year without dew points is still complete; a file without the column is not.
    raw.where(F.col("source_file") != lacking).withColumn("Dew_Point", F.lit(None).cast("double")).write.parquet(target)
    raw.where(F.col("source_file") == lacking).drop("Dew_Point").write.mode("append").parquet(target)
    landing_dir = str(tmp_path / "landing")
    found = {r.source_file: r.status for r in readings.ingest_load_history(spark, str(tmp_path), landing_dir).collect()}
    assert found.pop(lacking) == "rejected" and set(found.values()) == {"landed"}
    assert landing.landed_rows(spark, landing_dir).where(F.col("source_file") == lacking).count() == 0


def test_side_outputs_are_written_where_asked(spark, tmp_path):
    raw = read_table(spark, tables_dir("sf0.001"), "load_readings")
    one = raw.limit(1).withColumns({"area_id": F.lit(-1).cast("long"), "Hr_End": F.lit("01"), "System_Load": F.lit(9000.0),
                                    "Dry_Bulb": F.lit(50.0), "Dew_Point": F.lit(40.0)})
    raw.unionByName(one).write.parquet(str(tmp_path / "load_readings.parquet"))
    rows = readings.chronological_split(spark, str(tmp_path), str(tmp_path / "rejects"))
    assert rows.where("area_id = -1").count() == 0
    assert [(r.area_id, r.n) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == [(-1, 1)]
    clean = readings.clean_load_history(spark, str(tmp_path), str(tmp_path / "audit"))
    assert spark.read.parquet(str(tmp_path / "audit")).agg(F.sum("final_rows")).first()[0] == clean.count()
