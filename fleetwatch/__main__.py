"""Command line: run one job over a table set, e.g. from spark-submit.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/fleetwatch \\
        -m fleetwatch nightly hdfs:///data/fleet --out hdfs:///data/fleet_scores

``job`` is one of the names below; the result is written as Parquet to
``--out`` when given (replacing it), otherwise its row count is printed.
``prepare`` takes the sensor files from a folder of landed files with ``--landing``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fleetwatch.plans import matrix, nightly, score, streams, train

JOBS = {
    "prepare": matrix.training_matrix,
    "train": train.train_and_evaluate,
    "score": score.score_requests,
    "score-all-days": score.score_all_days,
    "nightly": nightly.nightly_run,
    "ingest-readings": streams.ingest_sensor_readings,
    "stream-matrix": streams.stream_training_matrix,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetwatch", description="Fleet predictive-maintenance jobs on Spark.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the source tables")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    parser.add_argument("--landing", help="prepare: read the sensor files below this folder instead of the table")
    args = parser.parse_args(argv)
    if args.landing and args.job != "prepare":
        parser.error("--landing goes with prepare")
    spark = SparkSession.builder.appName(f"fleetwatch-{args.job}").getOrCreate()
    if args.landing:
        result = matrix.prepare_from_landing_folder(spark, args.tables_dir, args.landing)
    else:
        result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
