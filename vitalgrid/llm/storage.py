"""Reading corpus tables and storing intermediate ones.

Intermediate tables go to the folder that ``spark.checkpoint.dir`` names, which
every executor shares, so a later stage reads finished files instead of
recomputing them when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.operators.materialize import shared_folder

#: Rows of a table that a join may send to all executors, at most. They pass through the driver.
SENT_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return a reader of it.

    The table lives as long as the checkpoint folder does, like Spark's own
    checkpoints."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joinable(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` for its next join, which shuffles both sides if it has more than ``SENT_ROWS`` rows.

    Spark decides by the bytes of the files that a table comes from. Stored ids take about
    one byte each there and about 90 when they are sent, so a list that looks small can fill
    the driver. ``rows`` is a bound for the rows where one is known; otherwise they are counted."""
    return df.hint("merge") if (df.count() if rows is None else rows) > SENT_ROWS else df
