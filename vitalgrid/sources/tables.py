"""Writers: catalog tables and CSV extracts.

Tables are published as Parquet in a versioned folder and the catalog name
is pointed at the new version only after the write has finished, so readers
see the old or the new table, never a partial one, and a rerun after a stop
simply publishes a fresh version (full refresh).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def default_root(spark: SparkSession) -> str:
    """Folder for published tables: ``vitalgrid`` under the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/vitalgrid"


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def publish_table(df: DataFrame, name: str, root: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` (``db.table``) and
    point the catalog name at it; returns the published table.

    The name is a catalog view over the version's folder, replaced in one
    catalog operation (``CREATE OR REPLACE VIEW``) after the write finished:
    readers resolve either the old or the new version, never a partial one.
    Partitions are discovered from the folder, so a partitioned version
    needs no partition metadata that could go stale."""
    spark = df.sparkSession
    root = (root or default_root(spark)).rstrip("/")
    db, _, table = name.rpartition(".")
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    location = f"{root}/{db or 'default'}/{table}/version={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT {columns} FROM parquet.`{location}`")
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy model under ``name`` as a temporary view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> int:
    """Write ``df`` as CSV part files with a header, replacing ``path``.

    With ``order_by`` the rows are range-partitioned and sorted, so reading
    the part files in name order gives that order. NULL is an empty field;
    text with commas or quotes is quoted with '"'. Returns the number of data
    rows found in the written files."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    spark = df.sparkSession
    return spark.read.options(**CSV_OPTIONS).csv(path).agg(F.count(F.lit(1))).first()[0]


def write_single_csv(df: DataFrame, path: str, order_by: list[str]) -> int:
    """Write ``df`` in order as one plain CSV file at ``path`` and return its records.

    Sorting is spread over the cluster, and the sorted partitions are kept on its disks
    until the file is there. One task then only reads them in a row and streams them into
    a file in a folder of its own. The finished file is renamed over an older one in one
    step, so readers never see half of it."""
    spark = df.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    written = Observation()
    ordered = df.orderBy(*order_by).persist(StorageLevel.DISK_ONLY)
    try:
        ordered.count()  # sorts in many tasks
        in_a_row = ordered.coalesce(1).observe(written, F.count(F.lit(1)).alias("rows"))
        in_a_row.write.options(**CSV_OPTIONS).csv(staging)
    finally:
        ordered.unpersist()

    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder, configuration = hadoop.Path(staging), spark.sparkContext._jsc.hadoopConfiguration()
    files = folder.getFileSystem(configuration)
    (part,) = [entry.getPath() for entry in files.globStatus(hadoop.Path(folder, "part-*"))]
    # A local file system keeps checksums in hidden files, which would move along.
    files.delete(hadoop.Path(folder, f".{part.getName()}.crc"), False)
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(folder.toUri(), configuration).rename(part, hadoop.Path(path), overwrite)
    files.delete(folder, True)
    return written.get["rows"]


# CSV dialect of the extracts: header line, '"' quoting, UTF-8, and text kept
# exactly (Spark trims leading and trailing spaces of written values unless told not to).
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
