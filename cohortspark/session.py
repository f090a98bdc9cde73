"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cohortspark",
                  driver_memory: str = "8g") -> SparkSession:
    """A local session configured the way the library expects (UTC, no UI)."""
    spark = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    configure_for_wide_plans(spark)
    return spark


def configure_for_wide_plans(spark: SparkSession) -> None:
    """Turn off constraint propagation, whose cost grows exponentially on plans with many
    derived columns and null tests (the cohort table has over 80 columns)."""
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, making a private one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared, fault-tolerant folder and is used as is.
    Local runs and tests have none, so a fresh scratch folder is taken for them.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():  # Spark adds a level of its own each time a folder is set
        return sc.getCheckpointDir()
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="cohortspark-ckpt-")
    sc.setCheckpointDir(current)
    return sc.getCheckpointDir()
