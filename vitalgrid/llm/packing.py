"""Packing documents into training sequences: concatenate and cut.

The first pass tokenizes each partition and stores the ids with their place in
the partition's own stream. Prefix sums over the partitions' totals turn those
places into positions in one corpus-wide stream, which the second pass cuts
into fixed windows. A document that crosses a window's end gives one piece on
either side, so only the very last sequence is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table, stored
from vitalgrid.llm.tokens import packed, read_tokenizer, word_ids

#: Longest training sequence, in tokens.
SEQUENCE_TOKENS = 4096
#: Token that closes every document.
END_OF_DOCUMENT = 2
#: Ids gathered before a batch goes back to Spark.
BATCH_BYTES = 8 << 20


def tokenized(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of every document, closed by ``end_id``, with its start in the partition's stream."""
    end = packed([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, at = word_ids(tokenizer), TaskContext.get().partitionId(), 0

        def batch(ids, first, starts, blobs):
            parts = pa.array([part] * len(starts), pa.int32())
            return pa.RecordBatch.from_arrays(
                [parts, ids.slice(first, len(starts)), pa.array(starts, pa.int64()), pa.array(blobs, pa.binary())],
                ["part", "doc_id", "part_start", "ids"],
            )

        for rows in batches:
            ids, first, starts, blobs, size = rows.column(0), 0, [], [], 0
            for text in rows.column(1):
                blob = words.encode(text.as_py()) + end
                starts.append(at)
                blobs.append(blob)
                at += len(blob) // 4
                size += len(blob)
                if size >= BATCH_BYTES:
                    yield batch(ids, first, starts, blobs)
                    first, starts, blobs, size = first + len(starts), [], [], 0
            if starts:
                yield batch(ids, first, starts, blobs)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"part int, doc_id {kind}, part_start long, ids binary")


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Cut the corpus into sequences of ``sequence_tokens`` ids and return their pieces.

    One row per piece of a document: ``doc_id``; ``start``, the document's ids
    before the piece; ``length``; ``ids``, unsigned little-endian 32-bit
    integers; ``doc_tokens``, the document's ids in all; ``sequence_id``; and
    ``offset`` in the sequence. Every id lies in one piece, and the pieces of a
    sequence follow each other without a gap.

    A NULL or empty text is a document of the closing id alone. Rows that repeat
    an id are packed each for itself. An empty table gives no rows."""
    streams = stored(tokenized(docs, id_col, text_col, read_tokenizer(tokenizer_path), end_id))
    streams = streams.withColumn("doc_tokens", F.expr("octet_length(ids) div 4"))

    # One row per partition of the input, so the running total is small and safe to broadcast.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = streams.groupBy("part").agg(F.sum("doc_tokens").alias("part_tokens"))
    offsets = totals.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_offset"))

    placed = streams.join(F.broadcast(offsets), "part").withColumn("first", F.col("part_offset") + F.col("part_start"))
    size = F.lit(sequence_tokens).cast("long")
    last = F.col("first") + F.col("doc_tokens") - 1

    def piece(sequence):
        start = F.greatest(sequence * size - F.col("first"), F.lit(0))
        end = F.least((sequence + 1) * size - F.col("first"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("first") + start - sequence * size).alias("offset"),
        )

    windows = F.sequence(F.floor(F.col("first") / size), F.floor(last / size))
    return placed.select("doc_id", "doc_tokens", F.explode(F.transform(windows, piece)).alias("piece")).select(
        "doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the packed ``documents`` table, with a checksum in place of the ids."""
    return pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
