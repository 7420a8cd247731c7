"""Alignment of two tokenizers over the same texts.

Two tokenizations of a text agree wherever a token of each ends at the same byte.
These common ends are found by a galloping intersection of the two lists of ends,
and cut the tokens into the smallest groups that cover the same bytes. Counts over
the whole corpus then tell which tokens of the one usually end with which tokens
of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitalgrid.llm.storage import read_table, stored
from vitalgrid.llm.tokens import byte_symbols
from vitalgrid.llm.words import chunks

#: Pairs of ids whose counts travel to every task at once; about 70 MB.
PAIRS_AT_ONCE = 4_000_000
#: Documents whose ids are handled at once.
BLOCK = 200
#: Ends that gallop from the same place.
STRIDE = 32

#: How a byte-level vocabulary splits a text before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the pattern above in tiktoken's matcher.
_LONG_SPACE = re.compile(r"\s{100000}")
_SPACE = "▁"

Batches = Iterator[pa.RecordBatch]


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two rising lists hold the same value, as positions in either.

    The values of the shorter list search the longer one, all at the same time. Every
    ``STRIDE``-th finds its place by a binary search. From there the next ones gallop:
    steps double until they pass the value, and a binary search looks within the
    last step."""
    if len(first) > len(second):
        return common_ends(second, first)[::-1]
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.repeat(np.searchsorted(second, first[::STRIDE]), STRIDE)[: len(first)]
    step, behind, last = np.ones_like(low), np.arange(len(low)), len(second) - 1
    while len(behind):
        ahead = low[behind] + step[behind]
        behind = behind[(ahead <= last) & (second[np.minimum(ahead, last)] < first[behind])]
        step[behind] *= 2
    high = np.minimum(low + step, len(second))
    low += step // 2
    while (low < high).any():
        middle = (low + high) // 2
        less = (low < high) & (second[np.minimum(middle, last)] < first)
        low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(middle, high))
    met = np.flatnonzero((low <= last) & (second[np.minimum(low, last)] == first))
    return met, low[met]


class Tokenizers:
    """A byte-level and a SentencePiece tokenizer, with the bytes of their tokens."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        values = {symbol: byte for byte, symbol in byte_symbols().items()}
        model = json.loads(byte_level_json)["model"]
        ranks = {bytes(map(values.__getitem__, entry)): i for entry, i in model["vocab"].items() if values.keys() >= set(entry)}
        merges = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "") for pair in model["merges"]]
        if [model["vocab"][merge] for merge in merges] != list(range(256, 256 + len(merges))):
            raise ValueError("the byte-level vocabulary must number its merges in their order, from 256 on")
        ranks = {token: i for token, i in ranks.items() if i < 256 + len(merges)}
        self.first = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.byte_level_json = byte_level_json
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.second_tokens = [
            bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace(_SPACE, " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.sizes = [np.array(list(map(len, tokens))) for tokens in (sorted(ranks, key=ranks.get), self.second_tokens)]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of a text with a space before it; none where the tokens stand for other bytes."""
        spaced = " " + text
        if len(text) >= 100_000 and _LONG_SPACE.search(text):
            patient = Tokenizer.from_str(self.byte_level_json)
            patient.encode_special_tokens = True
            first = patient.encode(spaced, add_special_tokens=False).ids
        else:
            first = self.first.encode_ordinary(spaced)
        second, blob = self.second.encode(text), spaced.encode()
        # Byte-level tokens always stand for the text's own bytes.
        return (first, second) if b"".join(map(self.second_tokens.__getitem__, second)) == blob else ([], [])

    def align(self, texts: list[str | None]) -> tuple[pa.Array, pa.Array]:
        """Marked ids of each text under either tokenizer: twice the id, and one more where
        the token closes a group.

        All texts are one long list of ends to the search, since each of them closes
        with a common end."""
        encoded = [self.encode(text) if text else ([], []) for text in texts]
        ids = [np.array([i for pair in encoded for i in pair[side]], "<i4") for side in (0, 1)]
        out = []
        for side, met in enumerate(common_ends(*(np.cumsum(size[own]) for size, own in zip(self.sizes, ids)))):
            bounds = np.cumsum([0, *(len(pair[side]) for pair in encoded)])
            marked = ids[side] * 2
            marked[met] += 1
            out.append(pa.array([marked[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()))
        return out[0], out[1]


def blocks(batches: Batches) -> Batches:
    """The same rows, a few at a time."""
    for rows in batches:
        for at in range(0, rows.num_rows, BLOCK):
            yield rows.slice(at, BLOCK)


def flat(column: pa.Array) -> np.ndarray:
    """The marked ids of all texts in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4")


def bounds(column: pa.Array) -> np.ndarray:
    """Where each text's ids start in that row, and the end."""
    return np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy())]) // 4


def pairs(first: pa.Array, second: pa.Array) -> np.ndarray:
    """The two ids that end each group, of all texts in a row, as one number."""
    last, partner = (ids[ids % 2 == 1] // 2 for ids in map(flat, (first, second)))
    return last.astype(np.int64) << 32 | partner


def closed_groups(column: pa.Array) -> np.ndarray:
    """Groups of each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flat(column) % 2)])[bounds(column)])


_workers: dict[int, Tokenizers] = {}


def aligned_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, id_col: str, text_col: str) -> DataFrame:
    """Marked ids of every document under either tokenizer, as 32-bit integers.

    Each task adds a row that holds no document but the ``pairs`` of ids that end its
    groups, and how many each of them ends in ``links``."""
    key = hash((byte_level_json, piece_model))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["doc_id", "first", "second", "pairs", "links"]

    def align(batches: Batches) -> Batches:
        if key not in _workers:
            _workers[key] = Tokenizers(byte_level_json, piece_model)
        known, times, kind = np.zeros(0, np.int64), np.zeros(0, np.int64), pa.null()
        for rows in batches:
            kind = rows.schema.field(0).type
            for start, end in chunks(rows.column(1)):
                found = _workers[key].align(rows.column(1)[start:end].to_pylist())
                new, more = np.unique(pairs(*found), return_counts=True)
                known, place = np.unique(np.concatenate([known, new]), return_inverse=True)
                times = np.bincount(place, np.concatenate([times, more]), len(known)).astype(np.int64)
                none = pa.nulls(end - start, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column(0)[start:end], *found, none, none], names)
        if len(known):
            none = [pa.nulls(1, kind), *[pa.nulls(1, pa.binary())] * 2]
            yield pa.RecordBatch.from_arrays([*none, pa.array([known]), pa.array([times])], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(align, f"doc_id {kind}, first binary, second binary, pairs array<long>, links array<long>")


def pair_counts(tokens: DataFrame) -> DataFrame:
    """How many groups of the corpus each pair of ids ends, and whether no other
    id of the first tokenizer ends more groups together with that of the second."""
    found = tokens.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "links")).alias("found"))
    counted = found.groupBy(F.col("found.pairs").alias("pair")).agg(F.sum("found.links").alias("links"))
    # An id has at most as many partners as the other vocabulary has entries.
    partners = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    return counted.withColumn("best", F.col("links") == F.max("links").over(partners))


def adding_counts(spark: SparkSession, counts: pa.Table) -> Callable[[Batches], Batches]:
    """Adds the ``counts`` of each document's pairs to its ``n_best`` and ``count_sum``."""
    order = np.argsort(counts["pair"].to_numpy())
    table = tuple(counts[name].to_numpy()[order] for name in ("pair", "links", "best"))
    shared = spark.sparkContext.broadcast(table)  # at most about PAIRS_AT_ONCE rows

    def add(batches: Batches) -> Batches:
        known, links, best = shared.value
        for rows in blocks(batches):
            wanted = pairs(*rows.columns[1:3])
            place = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
            held = known[place] == wanted if len(known) else np.zeros(len(wanted), bool)
            owner = np.repeat(np.arange(rows.num_rows), closed_groups(rows.column(1)))[held]
            sums = [column.to_numpy().copy() for column in rows.columns[3:5]]
            np.add.at(sums[0], owner, best[place[held]])
            np.add.at(sums[1], owner, links[place[held]])
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], *map(pa.array, sums)], rows.schema.names)

    return add


def written(ids: np.ndarray, closing: str) -> np.ndarray:
    """Marked ids as text, each with a comma or, at the end of a group, the ``closing`` sign."""
    different, which = np.unique(ids, return_inverse=True)
    return np.array([f"{i // 2}{closing if i % 2 else ','}" for i in different.tolist()], object)[which]


def write_groups(batches: Batches) -> Batches:
    """Each document's groups as text: ids joined by commas, a bar between the
    tokenizers and a semicolon between groups."""
    for rows in batches:
        first, second = map(flat, rows.columns[1:3])
        ends = [np.flatnonzero(ids % 2) + 1 for ids in (first, second)]
        # Each token stands behind its own earlier ones and the other side's of the groups before.
        groups = [np.cumsum(ids % 2) - ids % 2 for ids in (first, second)]
        words = np.empty(len(first) + len(second), object)
        words[np.arange(len(first)) + np.append(0, ends[1])[groups[0]]] = written(first, "|")
        words[np.arange(len(second)) + ends[0][groups[1]]] = written(second, ";")
        starts = [bounds(column) for column in rows.columns[1:3]]
        texts = ["".join(words[a:b].tolist())[:-1] for a, b in pairwise((starts[0] + starts[1]).tolist())]
        counts = [*map(np.diff, starts), closed_groups(rows.column(1))]
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), *(pa.array(c, pa.int64()) for c in counts), *rows.columns[3:5], pa.array(texts, pa.string())],
            ["doc_id", "n_first", "n_second", "n_groups", "n_best", "count_sum", "groups"],
        )


def align(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    byte_level_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Align a byte-level tokenizer with a SentencePiece one over every whole text.

    Texts are read with a space before them. Returns ``doc_id``; ``n_first`` and
    ``n_second``, the tokens of either; ``n_groups``; ``groups`` as text, such as
    ``12,7|30;5|2,81``; and over the pairs of ids that end a group together, where a
    pair's count is how many groups of the corpus it ends: ``count_sum``, their sum,
    and ``n_best``, how many pairs have the highest count of their second id.

    A NULL or empty text has no tokens, nor has one whose tokens stand for other bytes
    than its own. Rows that repeat an id are aligned each for itself, rows without an
    id too. An empty table gives no rows."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level_json = file.read()
    with open(piece_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    found = stored(aligned_tokens(docs, byte_level_json, piece_model, id_col, text_col))
    counts = stored(pair_counts(found))
    nothing = F.lit(0).cast("long")
    tokens = found.where("pairs IS NULL").select(
        "doc_id", "first", "second", nothing.alias("n_best"), nothing.alias("count_sum")
    )
    # More pairs than one broadcast may hold take one pass over the stored ids each.
    parts = -(-max(counts.count(), 1) // PAIRS_AT_ONCE)
    for part in range(parts):
        add = adding_counts(docs.sparkSession, counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow())
        if part < parts - 1:
            tokens = stored(tokens.mapInArrow(add, tokens.schema))
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(
        lambda batches: write_groups(add(batches)),
        f"doc_id {kind}, n_first long, n_second long, n_groups long, n_best long, count_sum long, groups string",
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the ``documents`` table, with a digest of each document's groups."""
    return align(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        F.when(F.col("n_first") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    )
