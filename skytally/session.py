"""Where jobs keep their durable output, and the session settings they expect.

Durable output (versioned report state, published reports, stream
checkpoints) goes under the shared folder the cluster names in
`spark.checkpoint.dir`, or under `spark.skytally.outputRoot` when that is set.
Only a session in local mode with neither setting gets a fresh scratch
folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_CONF = "spark.skytally.outputRoot"
ROWS_PER_TASK = 250_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _local_scratch(spark: SparkSession) -> str:
    """A fresh scratch folder for a session running in local mode only."""
    import tempfile

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(f"{d}/checkpoints")
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint` has a folder; uses the configured one."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if _is_local(spark):
            _local_scratch(spark)
            return spark.sparkContext.getCheckpointDir()
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their versioned output."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    # The configured folder itself: Spark's own checkpoint folder below it has a new name in each session.
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and _is_local(spark):
        _local_scratch(spark)
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a shared folder before running"
        )
    return d.rstrip("/") + "/skytally"


def tasks_for(df: DataFrame) -> list[int]:
    """The number of tasks to shuffle `df` to, so that each holds about ROWS_PER_TASK rows; counts them.

    Empty where one round of tasks is enough, which Spark sizes well by itself.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    return [tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []


def written(df: DataFrame) -> DataFrame:
    """Write a large intermediate table to the checkpoint folder and read it back.

    Used where several branches of a plan start from one costly table: they
    then read only the columns they need, and nothing is computed twice.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write a small intermediate result to the checkpoint folder and read it back.

    Used where several outputs derive from one bounded result: the plan
    above it runs once (the copy is written from a cached result, not
    recomputed), and the saved copy survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
