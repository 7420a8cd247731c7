"""Text quality by a vote of the nearest labelled documents in a latent space.

What marks a poor text is its form rather than its words: tables without prose,
shouting, stray symbols, the same word again and again. So each character stands
for its kind (small letter, capital, digit, white space, or a sign as it is), a
word that repeats the one before it becomes a mark of its own, and the features
are hashed runs of one to six of these, weighted by how rare they are. A truncated
singular value XX
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table

#: Slots that runs of characters' kinds are hashed into, a power of two.
SLOTS = 1 << 14
#: Lengths of the runs.
LENGTHS = range(1, 7)
#: Labelled documents of each class that vote, about.
TRAINING_DOCUMENTS = 2_000
#: Slots kept of a labelled document, those with the largest counts.
TRAINING_SLOTS = 4_000
#: Length of a latent vector.
DIMENSIONS = 96
#: Documents whose vote counts for one text.
NEIGHBOURS = 15
#: Documents multiplied at once.
BLOCK = 256
#: Characters handled at once; longer texts are read in overlapping segments.
SEGMENT = 1 << 18
#: Stands for a word that repeats the one before it.
REPEATED = "\x01"


def kind(character: str) -> int:
    """1 to 4 for letters, capitals, digits and white space; 0 for a sign that stands for itself."""
    tests = (character.isupper(), character.isdigit(), character.isspace(), character.isalpha())
    return next((number for number, true in zip((2, 3, 4, 1), tests) if true), 0)


#: Kind of each character up to U+FFFF; those beyond count as the last one.
_KINDS = np.array([kind(chr(code)) for code in range(1 << 16)], np.uint32)


def slot_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots that a whole text fills, and how often."""
    counts = np.zeros(SLOTS, np.int64)
    words = (text or "").split(" ")
    form = " ".join([REPEATED if word and word == last else word for word, last in zip(words, ["", *words])])
    for at in range(0, len(form), SEGMENT):
        part = form[at : at + SEGMENT + LENGTHS[-1] - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _KINDS[np.minimum(codes, len(_KINDS) - 1)]
        codes = np.where(kinds > 0, kinds, codes)
        own = min(SEGMENT, len(form) - at)  # runs that start later belong to the next segment
        runs = np.zeros(len(codes), np.uint32)
        for length in LENGTHS:
            if len(codes) < length:
                break
            runs = (runs[: len(codes) - length + 1] + codes[length - 1 :] + np.uint32(1)) * np.uint32(0x9E3779B1)
            runs ^= runs >> np.uint32(15)
            slots = (runs * np.uint32(0x85EBCA77)) >> np.uint32(33 - SLOTS.bit_length())
            counts += np.bincount(slots[:own], minlength=SLOTS)
    filled = np.flatnonzero(counts)
    return filled, counts[filled]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; a row of zeros stays."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


@dataclass
class Voters:
    """Labelled documents in the latent space.

    ``projection`` has a row for each slot, already weighted by its rarity;
    ``good_share`` is the score of a text that is like no labelled one."""

    projection: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    good_share: float

    def place(self, text: str | None) -> np.ndarray:
        """Latent vector of a text."""
        slots, counts = slot_counts(text)
        return (1 + np.log(counts)).astype(np.float32) @ self.projection[slots]

    def score(self, texts: list[str | None], neighbours: int) -> np.ndarray:
        """Share of good documents among the nearest ones, by similarity."""
        if not len(self.good):
            return np.full(len(texts), self.good_share)
        cosines = unit(np.stack([self.place(text) for text in texts])) @ self.vectors.T
        nearest = np.argpartition(-cosines, min(neighbours, cosines.shape[1]) - 1, axis=1)[:, :neighbours]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64)
        total = weights.sum(axis=1)
        share = (weights * self.good[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.where(total > 0, np.clip(share, 0, 1), self.good_share)


def latent_space(slots: list[np.ndarray], counts: list[np.ndarray], good: np.ndarray, good_share: float) -> Voters:
    """Place documents given as slots and counts in a space of their own.

    The decomposition is found by subspace iteration on blocks of documents, so
    the whole matrix is never held."""
    held_by = np.bincount(np.concatenate(slots), minlength=SLOTS)
    rarity = np.log((1 + len(slots)) / (1 + held_by)).astype(np.float32)

    def blocks() -> Iterator[tuple[slice, np.ndarray]]:
        for at in range(0, len(slots), BLOCK):
            rows = np.zeros((min(BLOCK, len(slots) - at), SLOTS), np.float32)
            for row, filled, times in zip(rows, slots[at : at + BLOCK], counts[at : at + BLOCK]):
                row[filled] = (1 + np.log(times)) * rarity[filled]
            yield slice(at, at + len(rows)), unit(rows)

    size = min(DIMENSIONS, len(slots))
    found = np.random.default_rng(0).standard_normal((len(slots), size)).astype(np.float32)
    for _ in range(4):
        found, _ = np.linalg.qr(found)
        axes = sum(rows.T @ found[place] for place, rows in blocks())
        for place, rows in blocks():
            found[place] = rows @ axes
    axes, _ = np.linalg.qr(axes)
    projection = rarity[:, None] * axes
    vectors = np.concatenate([rows @ axes for _, rows in blocks()])
    return Voters(projection.astype(np.float32), unit(vectors).astype(np.float32), good, good_share)


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Voters:
    """Choose the voters from ``docs`` (doc_id, text) and ``labels`` (doc_id, good boolean).

    About ``documents`` labelled documents of each class vote, picked by a hash of
    the id, each with at most ``TRAINING_SLOTS`` slots; this bounds what reaches the
    driver and the tasks. Rows without an id or a label do not count. Without any
    label every score is 0.5."""
    labels = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", "good")
    sizes = {row["good"]: row["count"] for row in labels.groupBy("good").count().collect()}
    good, poor = sizes.get(True, 0), sizes.get(False, 0)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    picked = labels.where(place * F.when(F.col("good"), good).otherwise(poor) < documents)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            slots, counts = [], []
            for text in rows.column(0):
                filled, times = slot_counts(text.as_py())
                most = np.sort(np.argsort(-times, kind="stable")[:TRAINING_SLOTS])
                slots.append(filled[most].astype(np.int32))
                counts.append(times[most].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column(1), pa.array(slots, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["good", "slots", "counts"],
            )

    # The sample is bounded by ``documents``, so it is safe to broadcast.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")
        .select("text", "good")
        .mapInArrow(features, "good boolean, slots array<int>, counts array<int>")
        .toArrow()
    )
    share = good / (good + poor) if good + poor else 0.5
    if not rows.num_rows:
        return Voters(np.zeros((SLOTS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, bool), share)
    return latent_space(
        [row.values.to_numpy() for row in rows["slots"]],
        [row.values.to_numpy() for row in rows["counts"]],
        rows["good"].to_numpy().astype(bool),
        share,
    )


def quality(
    docs: DataFrame, voters: Voters, id_col: str = "doc_id", text_col: str = "text", neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score``, from 0 for poor to 1 for good.

    A NULL or empty text is like no labelled one and gets the share of good
    documents among all labelled ones. Rows that repeat an id are scored each for
    itself, rows without an id too. An empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)  # bounded by the sample of ``train``

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, BLOCK):
                block = rows.slice(at, BLOCK)
                found = shared.value.score(block.column(1).to_pylist(), neighbours)
                yield pa.RecordBatch.from_arrays([block.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scores, f"doc_id {kind}, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, voted on by labelled ones outside the held-out fifth.

    ``predicted`` is 1 from a score of 0.3 on: a text is poor only where most of its
    neighbours are."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    voters = train(docs, labels.where(~held_out))
    return quality(docs, voters).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
