"""Secret scans with corpus-wide ownership frequency.

Patterns find candidates, and the corpus tells what they are: a value that many
owners hold is a copied example, one that a single owner holds looks live. The
strict patterns always count. A looser one, any long run of mixed letters and
digits, only counts where ownership speaks for a live credential.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table, stored

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "opaque")
#: Values with more owners than this are copied examples.
MAX_OWNERS = 2

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# These two take whole runs, so asking for the least length at once finds the same matches.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

_FOUND = "array<struct<start:int,rank:int,end:int,value:binary>>"


def candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, rank of the kind, end, secret value) of each candidate, in code points."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    strict = sorted((start, end) for start, _, end, _ in found)
    at = reach = 0  # strict spans that begin before the end of this match, and how far they reach
    for m in _OPAQUE.finditer(text):
        value = m[0]
        while at < len(strict) and strict[at][0] < m.end():
            reach = max(reach, strict[at][1])
            at += 1
        mixed = any(c.isdigit() for c in value) and not value.isupper() and not value.islower()
        if mixed and reach <= m.start():
            found.append((m.start(), 3, m.end(), value))
    return sorted(found)


def scan(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """Candidates of every row, with a 128-bit hash in place of each value."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [
                [
                    {"start": start, "rank": rank, "end": end, "value": blake2b(value.encode(), digest_size=16).digest()}
                    for start, rank, end, value in candidates(text.as_py())
                ]
                for text in rows.column(3)
            ]
            kind = pa.list_(
                pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("value", pa.binary())])
            )
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:3], pa.array(found, kind)], ["doc_id", "repository", "owner", "found"]
            )

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(repository_col).cast("string").alias("repository"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(text_col).cast("string").alias("text"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"doc_id {kind}, repository string, owner string, found {_FOUND}")


def ownership(scanned: DataFrame) -> DataFrame:
    """Distinct repositories and owners of each candidate value; a missing owner counts as one more."""
    values = scanned.select(
        F.explode("found.value").alias("value"),
        F.coalesce("repository", F.lit("")).alias("repository"),
        F.coalesce("owner", F.lit("")).alias("owner"),
    )
    return values.groupBy("value").agg(
        F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners")
    )


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "source",
    owner_col: str = "source",
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """Secrets of every row: ``doc_id`` and ``spans``, an array of (start, kind, end,
    repositories, owners, live) by start, in code points with the end exclusive.

    ``live`` marks values that at most ``max_owners`` owners hold. Spans of the kind
    ``opaque`` are listed only where they are live. Rows that repeat an id each get
    their own result; a NULL or empty text has no spans."""
    scanned = stored(scan(docs, id_col, text_col, repository_col, owner_col).withColumn(
        "row", F.monotonically_increasing_id()
    ))
    names = F.array(*[F.lit(kind) for kind in KINDS])
    span = F.struct(
        "candidate.start",
        "candidate.rank",
        "candidate.end",
        names[F.col("candidate.rank")].alias("kind"),
        "repositories",
        "owners",
        (F.col("owners") <= max_owners).alias("live"),
    )
    with_some = (
        scanned.where(F.size("found") > 0)
        .select("row", "doc_id", F.explode("found").alias("candidate"))
        .withColumn("value", F.col("candidate.value"))
        .join(ownership(scanned), "value")
        .withColumn("span", span)
        .groupBy("row", "doc_id")
        .agg(F.array_sort(F.collect_list("span")).alias("spans"))
        .select("doc_id", F.filter("spans", lambda s: (s["kind"] != "opaque") | s["live"]).alias("spans"))
    )
    kind = with_some.schema["spans"].dataType
    without = scanned.where(F.size("found") == 0).select("doc_id", F.array().cast(kind).alias("spans"))
    return with_some.unionByName(without)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with counts by kind and a digest of the strict ones."""

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "opaque")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
