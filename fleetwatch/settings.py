"""Domain constants and session-level settings shared by all jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Interruptions that make a day's label positive: the monitored subsystem
# code and the unscheduled kinds, compared as exact text.
MONITORED_SUBSYSTEM = "3453"
UNSCHEDULED_KINDS = ("Delay", "Safety", "AircraftOnGround")

# An interruption marks its own day and the six days before it.
HORIZON_DAYS = 7

# Class names of the label and their indices (descending alphabetical order).
POSITIVE_LABEL = "Maintenance"
NEGATIVE_LABEL = "NoMaintenance"
LABELS_BY_INDEX = (NEGATIVE_LABEL, POSITIVE_LABEL)

# Model features, in the order the assembler packs them.
FEATURE_COLUMNS = ("FH", "FC", "DM", "SensorAVG")

# Train/test split of the training run.
SPLIT_WEIGHTS = (0.7, 0.3)
SPLIT_SEED = 123456

# Decision-tree settings (gini impurity, depth 5, 32 bins, 1 row per node).
TREE_PARAMS = {"impurity": "gini", "maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1}

# Character set treated as white space around text fields.
WHITESPACE = " \t\n\r\f\u000b"

# Two-digit years up to this value belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 68


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs keep their written tables, models and streaming checkpoints below it,
    so every executor and a restarted driver see the same files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a folder of its own is shared
        # by all its tasks; clusters must name theirs.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetwatch-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that all "
            "executors share (for example an HDFS or object-store path)"
        )
    return configured.rstrip("/")
