"""Exact deduplication by 128-bit content hash.

Rows are grouped by the MD5 of their normalised text, and inside a hash by the
text itself, so two texts that share a hash still form two groups. Counts and
the row to keep are combined before the shuffle: a text that fills a third of
the corpus costs one row per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z and nothing else; NULL becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Give every row the id of the row that stays for its text.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts
    as the empty text. ``keep`` is ``smallest`` or ``largest``: which id of a
    group stays. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Rows that repeat an id and a text are one document: they count in
    ``group_size`` and are kept or dropped together. A row without an id stays
    only where no row of its group has one. An empty table gives no rows."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    rows = docs.select(F.col(id_col).alias("doc_id"), fold_ascii_case(F.col(text_col)).alias("body"))
    groups = (
        rows.groupBy(F.unhex(F.md5("body")).alias("hash"), "body")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size")
    )
    members = rows.select(
        "doc_id", F.unhex(F.md5("body")).alias("hash"), F.unhex(F.sha2("body", 256)).alias("digest")
    )
    return members.join(groups, ["hash", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, one for each different text, with all their columns.

    The smallest id of a group stays; a row without one stays only where no row
    of its group has an id. Hash and text are compared as in ``exact_duplicates``,
    but the rows travel with their group, so no join follows."""
    body = fold_ascii_case(F.col(text_col))
    order = F.struct(F.col(id_col).isNull(), F.col(id_col), F.unhex(F.md5(text_col)))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), order.alias("order"), body.alias("body"))
    kept = rows.groupBy(F.unhex(F.md5("body")).alias("hash"), "body").agg(F.min_by("row", "order").alias("row"))
    return kept.select("row.*")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of the ``documents`` table; the largest id of a group stays."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest")
