"""The measurement job: landing JSON (or typed Parquet) in, partitioned Parquet out.

Command line::

    spark-submit --py-files ergflow.zip ergflow/job.py <input_path> <output_path> \
        [--input-format json|parquet] [--schema landing] [--min-year 2019]
        [--keep-key | --drop-key] [--files-per-date N] [--rebalance]

The dataset is written to ``<output_path>/measurements_data``, partitioned by
``year`` then ``date``, replacing what is there (static overwrite). The process
exits non-zero when the job fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ergflow.operators.preparation import prepare_measurements
from ergflow.sources.json_folder import read_json_folder
from ergflow.sources.partitioned import DATASET_NAME, DEFAULT_KEYS, write_partitioned
from ergflow.sources.tables import landing_schema, measurements_schema


def dataset_path(output_path: str, name: str = DATASET_NAME) -> str:
    return f"{output_path.rstrip('/')}/{name}"


def _refuse_overlap(input_path: str, target: str) -> None:
    a, b = input_path.rstrip("/") + "/", target.rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"output {target!r} overlaps input {input_path!r}; an overwrite would destroy the input")


def write_prepared(
    prepared: DataFrame,
    output_path: str,
    overwrite: str = "static",
    files_per_date: int = 1,
    rebalance: bool = False,
) -> str:
    """Write prepared rows as ``measurements_data`` partitioned by year then date."""
    target = dataset_path(output_path)
    write_partitioned(prepared, target, DEFAULT_KEYS, overwrite=overwrite, files_per_partition=files_per_date,
                      rebalance=rebalance)
    return target


def run_typed(
    spark: SparkSession,
    measurements: DataFrame,
    output_path: str,
    min_year: int = 2019,
    keep_key: bool = False,
    overwrite: str = "static",
    files_per_date: int = 1,
    rebalance: bool = False,
) -> str:
    """Prepare already-typed measurements and overwrite the partitioned dataset."""
    prepared = prepare_measurements(measurements, min_year=min_year, keep_key=keep_key)
    return write_prepared(prepared, output_path, overwrite, files_per_date, rebalance)


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    schema: StructType | str | None = None,
    min_year: int = 2019,
    keep_key: bool = True,
    files_per_date: int = 1,
    rebalance: bool = False,
) -> str:
    """Read the landing folder's ``*.json`` files, prepare them and overwrite the dataset.

    Malformed lines are dropped with the corrupt-record column; the row id is
    assigned after the year filter. Returns the dataset path.
    """
    target = dataset_path(output_path)
    _refuse_overlap(input_path, target)
    raw = read_json_folder(spark, input_path, schema)
    prepared = prepare_measurements(raw, min_year=min_year, keep_key=keep_key)
    return write_prepared(prepared, output_path, "static", files_per_date, rebalance)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ergflow.job", description=__doc__.split("\n")[0])
    parser.add_argument("input_path")
    parser.add_argument("output_path")
    parser.add_argument("--input-format", choices=["json", "parquet"], default="json",
                        help="a landing folder of JSON Lines files, or typed measurements in Parquet")
    parser.add_argument("--schema", choices=["infer", "landing"], default="infer",
                        help="JSON only: infer types over all records, or use the declared landing schema")
    parser.add_argument("--min-year", type=int, default=2019)
    key = parser.add_mutually_exclusive_group()
    key.add_argument("--drop-key", dest="keep_key", action="store_false", default=None,
                     help="drop measurement_id (the default for Parquet input)")
    key.add_argument("--keep-key", dest="keep_key", action="store_true",
                     help="keep measurement_id (the default for JSON input)")
    parser.add_argument("--files-per-date", type=int, default=1, help="salt every date over N files")
    parser.add_argument("--rebalance", action="store_true",
                        help="let adaptive execution split hot dates into several files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("ergflow-measurements").getOrCreate()
    try:
        print(f"Reading {args.input_path}")
        if args.input_format == "parquet":
            keep_key = bool(args.keep_key)
            _refuse_overlap(args.input_path, dataset_path(args.output_path))
            measurements = spark.read.schema(measurements_schema()).parquet(args.input_path)
            target = run_typed(spark, measurements, args.output_path, args.min_year, keep_key,
                               files_per_date=args.files_per_date, rebalance=args.rebalance)
        else:
            keep_key = args.keep_key is not False
            schema = landing_schema() if args.schema == "landing" else None
            target = run(spark, args.input_path, args.output_path, schema, args.min_year, keep_key=keep_key,
                         files_per_date=args.files_per_date, rebalance=args.rebalance)
        print(f"Wrote {target}")
        return 0
    except Exception as exc:  # report and exit non-zero so the scheduler sees the failure
        print(f"Job failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
