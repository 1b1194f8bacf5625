"""Named Parquet tables of a data folder, and the declared measurement schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MEASUREMENTS_DDL = (
    "measurement_id bigint, startTime string, exercise_type string, year bigint, athlete_id bigint, "
    "device struct<id:bigint,model:string,firmware:string>, distance_m double, duration_s double, "
    "heart_rate array<int>, tags array<string>, notes string, source_file string, ingest_ts timestamp"
)

# The landing JSON as the job reads it: every field of a measurement record, with the
# types inference gives over the whole landing folder, so streams need no inference pass.
LANDING_DDL = (
    "_corrupt_record string, athlete_id bigint, device struct<firmware:string,id:bigint,model:string>, "
    "distance_m double, duration_s double, exercise_type string, firmware_note string, "
    "heart_rate array<bigint>, measurement_id bigint, notes string, raw_counter decimal(24,0), "
    "startTime string, year bigint"
)


def measurements_schema() -> StructType:
    return StructType.fromDDL(MEASUREMENTS_DDL)


def landing_schema() -> StructType:
    return StructType.fromDDL(LANDING_DDL)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements with their declared schema: no inference pass over the data."""
    return spark.read.schema(measurements_schema()).parquet(f"{tables_dir.rstrip('/')}/measurements.parquet")
