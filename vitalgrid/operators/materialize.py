"""Materialising intermediate results and joining small lookup tables.

``materialize`` cuts lineage with a reliable checkpoint in the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), so a lost executor does
not force a recomputation of everything upstream. ``store`` writes files instead,
whose size the planner knows; ``join_lookup`` relies on that to broadcast only
small lookup tables. ``gather`` brings the rows of a key together in tasks of bounded size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


#: Rows that one task sorts or groups after ``gather``, about.
TASK_ROWS = 250_000


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; where none is set, one under the warehouse."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        context.setCheckpointDir(f"{warehouse}/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame reading the stored result."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return a DataFrame that reads the files.

    Unlike a checkpoint this tells the planner the true size, which loops need: estimates
    carried from round to round grow beyond all bounds. With ``partition_by`` a filter on
    that column reads only its own files; rows are first gathered by it, large groups in
    several tasks."""
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    if partition_by:
        df.hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by).parquet(path, compression="zstd")
    else:
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def gather(df: DataFrame, column: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Shuffle ``df`` so that all rows with the same ``column`` are in one task.

    More rows give more tasks, not larger ones, which would sort on disk. For that the
    rows are counted first. Spark still merges small partitions where few rows come."""
    tasks = -(-df.count() // task_rows)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, column)
    return df.repartition(column)


def write_observed(df: DataFrame, columns: list[str], metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
    """Store ``columns`` of ``df`` in the shared folder and collect aggregate ``metrics``
    over its rows in the same pass.

    ``df`` should end in a scan or a projection: its tasks then write the rows, and a
    task that is run again after a lost executor counts once."""
    spark, seen = df.sparkSession, Observation()
    path = f"{shared_folder(spark)}/observed-{uuid.uuid4().hex}"
    stored = df.observe(seen, *[metric.alias(name) for name, metric in metrics.items()]).select(*columns)
    stored.write.parquet(path)
    return spark.read.schema(stored.schema).parquet(path), seen.get


def join_lookup(big: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to an aggregated ``lookup`` table, which is computed once.

    The lookup is stored first, so the planner knows its size in bytes: it is broadcast
    within Spark's limit (``spark.sql.autoBroadcastJoinThreshold``). Beyond it, both sides
    are shuffled on ``on``, and adaptive execution splits skewed partitions."""
    return big.join(store(lookup), on, how)
