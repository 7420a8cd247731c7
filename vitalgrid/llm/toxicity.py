"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the different runs of 2 to 5 characters in it, hashed into
a fixed number of slots. Each slot is scaled by how much more often toxic texts
hold it than clean ones, or to nothing where that may be chance, and a logistic
model is fitted on the scaled slots.
Scoring a text is then one table lookup per slot, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table

#: Slots that n-grams are hashed into, a power of two.
SLOTS = 1 << 18
#: Lengths of the character n-grams.
LENGTHS = range(2, 6)
#: Labelled documents of each class that the model is fitted on, about.
TRAINING_DOCUMENTS = 1_500
#: Standard errors that a log-count ratio must exceed to count.
EVIDENCE = 3.0
#: Characters handled at once; longer texts are read in overlapping segments.
SEGMENT = 1 << 18


class Slots:
    """Finds the different slots of a text."""

    def __init__(self) -> None:
        self.seen = np.zeros(SLOTS, bool)

    def of(self, text: str | None) -> np.ndarray:
        text = (text or "").lower()
        for at in range(0, len(text), SEGMENT):
            part = text[at : at + SEGMENT + LENGTHS[-1] - 1]
            codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
            grams = codes * np.uint32(0x9E3779B1)
            for length in range(2, LENGTHS.stop):
                if len(codes) < length:
                    break
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[length - 1 :]
                if length in LENGTHS:
                    mixed = grams * np.uint32(0xC2B2AE3D)
                    self.seen[mixed >> np.uint32(32 - SLOTS.bit_length() + 1)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found.astype(np.int32)


@dataclass
class Model:
    """A weight for each slot, already scaled by its log-count ratio."""

    weights: np.ndarray
    bias: float

    def score(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[slots].sum(dtype=np.float64) + self.bias, -30, 30))))


def fit(slots: np.ndarray, sizes: np.ndarray, toxic: np.ndarray, toxic_share: float,
        penalty: float = 4.0, steps: int = 100) -> Model:
    """Fit on documents given as slots in a row, ``sizes`` of them for each document.

    ``toxic_share`` is the share of toxic documents outside the sample; it sets
    the weight of either class. A sample with one class only gives its share as
    every score."""
    share = min(max(toxic_share, 1e-6), 1 - 1e-6)
    if toxic.all() or not toxic.any():
        return Model(np.zeros(SLOTS, np.float32), float(np.log(share / (1 - share))))
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    held = toxic[owner]
    with_toxic = np.bincount(slots[held], minlength=SLOTS) + 1.0
    with_clean = np.bincount(slots[~held], minlength=SLOTS) + 1.0
    ratio = np.log(with_toxic / (toxic.sum() + 2) / (with_clean / ((~toxic).sum() + 2)))
    # Few slots tell the classes apart. The others would drown them in noise.
    ratio[np.abs(ratio) <= EVIDENCE * np.sqrt(1 / with_toxic + 1 / with_clean)] = 0
    telling = ratio[slots] != 0
    slots, owner = slots[telling], owner[telling]
    rows = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))

    scaled = ratio[slots].astype(np.float32)
    weights, bias = np.zeros(SLOTS), float(np.log(share / (1 - share)))
    first, second, bias_moments = np.zeros(SLOTS), np.zeros(SLOTS), [0.0, 0.0]
    for step in range(1, steps + 1):  # Adam: full gradients, so the result does not depend on an order
        z = np.bincount(owner, scaled * weights[slots], minlength=len(sizes)) + bias
        error = rows * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic)
        slope = np.bincount(slots, scaled * error[owner], minlength=SLOTS) + penalty * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        bias_moments = [0.9 * bias_moments[0] + 0.1 * error.sum(), 0.99 * bias_moments[1] + 0.01 * error.sum() ** 2]
        grow, settle = 1 - 0.9**step, 1 - 0.99**step
        rate = 0.02 * (1 - step / (steps + 1))
        weights -= rate * (first / grow) / (np.sqrt(second / settle) + 1e-8)
        bias -= rate * (bias_moments[0] / grow) / (np.sqrt(bias_moments[1] / settle) + 1e-8)
    return Model((weights * ratio).astype(np.float32), float(bias))


def sampled(labels: DataFrame, documents: int) -> tuple[DataFrame, float]:
    """About ``documents`` rows of either class of (doc_id, toxic), picked by a
    hash of the id, and the share of toxic rows among all of them."""
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    picked = labels.where(
        F.when(F.col("toxic"), place * toxic < documents).otherwise(place * clean < documents)
    )
    return picked, toxic / max(toxic + clean, 1)


def train(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit the model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic boolean).

    It is fitted on a sample of about ``documents`` labelled documents of each
    class, which bounds what reaches the driver. Rows without an id or a label
    are not learned from; without any label every score is 0.5."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    picked, share = sampled(labels, documents)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for rows in batches:
            found = [slots.of(text.as_py()) for text in rows.column(0)]
            yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(found, pa.list_(pa.int32()))], ["toxic", "slots"])

    # The sample is bounded by ``documents``, so it is safe to broadcast.
    rows = (
        docs.join(F.broadcast(picked), "doc_id")
        .select("text", "toxic")
        .mapInArrow(features, "toxic boolean, slots array<int>")
        .toArrow()
    )
    if not rows.num_rows:
        return Model(np.zeros(SLOTS, np.float32), 0.0)
    lists = rows["slots"].combine_chunks()
    return fit(
        lists.flatten().to_numpy(),
        np.diff(lists.offsets.to_numpy()),
        rows["toxic"].to_numpy().astype(bool),
        share,
    )


def toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` from 0 to 1, ``predicted`` 1 from 0.5 on.

    A NULL or empty text has no n-gram and gets the model's base rate."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for rows in batches:
            found = [model.score(slots.of(text.as_py())) for text in rows.column(1)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scores, f"doc_id {kind}, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that a model never learns from."""
    return F.crc32(doc_id.cast("string")) % parts == part


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    aside = held_out(F.col("doc_id"), 5, 0)
    model = train(docs, labels.where(~aside))
    return toxicity(docs, model).select("doc_id", aside.alias("held_out"), "score", "predicted")
