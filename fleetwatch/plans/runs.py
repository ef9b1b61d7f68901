"""Run folders: outputs of one run kept together, with completed-step markers.

A job that writes several outputs (matrix, model, metrics, scores) writes
them into one run folder. After each output is complete it writes a small
marker under ``<run>/steps/<step>``; the run counts as committed once its
``committed`` marker exists. Readers take the newest committed run, so they
never see a mix of two runs, and a restarted job resumes the newest
uncommitted run from its first missing step.

A model or a table that is served from a fixed path works the same way: each save
is a version in a folder of its own below the path, and committing it replaces what
readers get from there. They never meet half a save, nothing is deleted, and former
versions stay for going back.
"""

from __future__ import annotations

import datetime
import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITTED = "committed"
STARTED = "started"


def new_run(spark: SparkSession, runs_dir: str) -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    run = f"{runs_dir}/{stamp}-{uuid.uuid4().hex[:8]}"
    mark_step(spark, run, STARTED)
    return run


def mark_step(spark: SparkSession, run: str, step: str) -> None:
    marker = spark.range(1).select(F.lit(step).alias("step"))
    marker.write.mode("overwrite").text(f"{run}/steps/{step}")


def completed_steps(spark: SparkSession, run: str) -> set[str]:
    try:
        rows = spark.read.text(f"{run}/steps/*").select("value").distinct().collect()
    except AnalysisException:
        return set()
    return {r.value for r in rows}


def runs_with_step(spark: SparkSession, runs_dir: str, step: str) -> list[str]:
    """Run folders under ``runs_dir`` holding the marker ``step``, oldest first."""
    try:
        paths = (
            spark.read.text(f"{runs_dir}/*/steps/{step}")
            .select(F.col("_metadata.file_path").alias("p"))
            .distinct()
            .collect()
        )
    except AnalysisException:
        return []
    names = set()
    for r in paths:
        m = re.search(r"/([^/]+)/steps/" + re.escape(step) + "/", r.p)
        if m:
            names.add(m.group(1))
    return [f"{runs_dir}/{n}" for n in sorted(names)]


def latest_committed(spark: SparkSession, runs_dir: str) -> str | None:
    runs = runs_with_step(spark, runs_dir, COMMITTED)
    return runs[-1] if runs else None


def resume_or_start(spark: SparkSession, runs_dir: str) -> str:
    """The newest started run that never committed, else a new run."""
    started = runs_with_step(spark, runs_dir, STARTED)
    committed = set(runs_with_step(spark, runs_dir, COMMITTED))
    if started and started[-1] not in committed:
        return started[-1]
    return new_run(spark, runs_dir)


def new_version(spark: SparkSession, path: str) -> str:
    """A folder to save the next version of ``path`` in; readers see it once :func:`serve` has been called."""
    return f"{new_run(spark, path)}/content"


def serve(spark: SparkSession, version: str) -> None:
    """Let the path of ``version`` stand for it from now on."""
    mark_step(spark, version.removesuffix("/content"), COMMITTED)


def served(spark: SparkSession, path: str) -> str | None:
    """The folder of the version that ``path`` stands for, or None before its first."""
    run = latest_committed(spark, path)
    return run and f"{run}/content"
