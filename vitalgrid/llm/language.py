"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound
into one vector: each letter's vector is rotated by its place and the three are
multiplied. A text is the sum of its bound vectors, a language the sum of its
texts, and a text gets the language whose vector lies closest by cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table
from vitalgrid.llm.toxicity import held_out

#: Length of the vectors; unrelated ones have a cosine of about 1 / sqrt(DIMENSIONS).
DIMENSIONS = 1024
#: Labelled documents of each language that a profile is made of, about.
TRAINING_DOCUMENTS = 2_000
#: Different runs of three letters from which on a text's cosine tells whether it is like a language.
ENOUGH_RUNS = 40
#: What a text without a letter gets.
UNDETERMINED = "und"
#: Characters and texts handled at once.
BLOCK_CHARACTERS, BLOCK_TEXTS = 1 << 19, 256
#: Different three-letter runs bound at once.
RUNS_AT_ONCE = 1 << 14


class Profiles:
    """Turns texts into vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.row = np.full(0x110000, -1, np.int32)  # of a code point; 0 for anything but letters
        self.letters = np.ones((1, dimensions), np.int8)

    def rows(self, codes: np.ndarray) -> np.ndarray:
        """Row of each code point's vector; a letter's vector depends on its code point alone."""
        found = self.row[codes]
        if (found < 0).any():
            added = [self.letters]
            for code in np.unique(codes[found < 0]):
                self.row[code] = 0
                if chr(code).isalpha():
                    signs = np.random.default_rng(int(code)).integers(0, 2, (1, self.dimensions), np.int8) * 2 - 1
                    self.row[code] = len(self.letters) + len(added) - 1
                    added.append(signs.astype(np.int8))
            self.letters = np.concatenate(added)
            found = self.row[codes]
        return found

    def block(self, texts: list[str]) -> np.ndarray:
        """One vector for each text; zeros for a text without a letter."""
        sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        rows = self.rows(codes).astype(np.int64)
        middle = np.flatnonzero(rows[1:-1]) + 1  # a three-letter run belongs to the text of its middle letter
        if rows[0]:
            middle = np.concatenate([[0], middle])  # rows[-1], before the first letter, is the closing space
        base = len(self.letters)
        runs = (rows[middle - 1] * base + rows[middle]) * base + rows[middle + 1]
        distinct, place = np.unique(runs, return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), sizes)[middle]
        once, twice = np.roll(self.letters, 1, axis=1), np.roll(self.letters, 2, axis=1)
        made = np.zeros((len(texts), self.dimensions), np.float32)
        # Scripts with many letters have many different runs, so those are bound some at a time.
        for first in range(0, len(distinct), RUNS_AT_ONCE):
            some = distinct[first : first + RUNS_AT_ONCE]
            bound = (twice[some // base // base] * once[some // base % base] * self.letters[some % base]).astype(np.float32)
            here = slice(None) if len(some) == len(distinct) else (place >= first) & (place < first + len(some))
            cells = owner[here] * len(some) + place[here] - first
            counts = np.bincount(cells, minlength=len(texts) * len(some)).reshape(len(texts), len(some))
            made += counts.astype(np.float32) @ bound
        return made

    def of(self, texts: list[str | None]) -> np.ndarray:
        """Vectors of whole texts; long ones are read in segments whose vectors add up."""
        made = np.zeros((len(texts), self.dimensions), np.float32)
        parts: list[str] = []
        owners: list[int] = []
        size = 0

        def add() -> None:
            if parts:
                np.add.at(made, owners, self.block(parts))

        for i, text in enumerate(texts):
            text = (text or "").lower()
            for at in range(0, len(text), BLOCK_CHARACTERS):
                parts.append(text[at : at + BLOCK_CHARACTERS])
                owners.append(i)
                size += len(parts[-1])
                if size >= BLOCK_CHARACTERS or len(parts) >= BLOCK_TEXTS:
                    add()
                    parts, owners, size = [], [], 0
        add()
        return made


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """A profile for each ``lang`` of ``docs`` (doc_id, text, lang).

    A profile bundles about ``documents`` texts of its language, picked by a hash
    of their ids, so what reaches the driver is one vector per language. Rows
    without a language are not learned from."""
    docs = docs.where("lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    size = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = Profiles(), {}
        for rows in batches:
            langs = np.array(rows.column(1).to_pylist(), dtype=object)
            vectors = unit(profiles.of(rows.column(0).to_pylist()))
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums)), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["lang", "vector"]
            )

    sums = (
        docs.where(place * size < documents)
        .select("text", "lang")
        .mapInArrow(bundle, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector").alias("at", "value"))
        .groupBy("lang", "at")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("vector"))
    )
    return {row["lang"]: unit(np.array([x["value"] for x in row["vector"]])) for row in sums.collect()}


def search(profiles: dict[str, np.ndarray]) -> Callable[[Profiles, list[str | None]], tuple[list[str], np.ndarray]]:
    """A function that gives texts the closest language and its cosine."""
    names = sorted(profiles)
    table = np.stack([profiles[name] for name in names]).astype(np.float32) if names else None

    def nearest(vectors_of: Profiles, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        vectors = unit(vectors_of.of(texts))
        if table is None:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cosines = vectors @ table.T
        blank = ~vectors.any(axis=1)
        langs = [UNDETERMINED if none else names[i] for i, none in zip(cosines.argmax(axis=1), blank, strict=True)]
        return langs, np.clip(np.where(blank, 0, cosines.max(axis=1)), 0, 1)

    return nearest


def identify(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, and its cosine as ``score``.

    A text that is NULL or has no letter gets ``und`` with a score of 0, and so
    does every text where no language was learned."""
    nearest = search(profiles)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors_of = Profiles()
        for rows in batches:
            langs, scores = nearest(vectors_of, rows.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")


def has_enough_runs(text: str) -> bool:
    """Whether a text has ``ENOUGH_RUNS`` different runs of three letters, counted by their middle letter."""
    runs, before, middle = set(), " ", " "
    for character in chain(text.lower(), " "):
        after = character if character.isalpha() else " "
        if middle != " ":
            runs.add((before, middle, after))
            if len(runs) >= ENOUGH_RUNS:
                return True
        before, middle = middle, after
    return False


def keep_identified(
    docs: DataFrame, profiles: dict[str, np.ndarray], min_score: float, text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose text has a language with a cosine of ``min_score``
    or more, with all their columns; texts without a letter go.

    Few letters have a low cosine in their own language too, and so has a text that
    repeats a few words. So texts without enough different runs of letters stay."""
    nearest, at = search(profiles), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors_of = Profiles()
        for rows in batches:
            texts = rows.column(at).to_pylist()
            langs, scores = nearest(vectors_of, texts)
            kept = np.array(langs) != UNDETERMINED
            for i in np.flatnonzero(kept & (scores < min_score)):
                kept[i] = not has_enough_runs(texts[i])
            yield rows.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    aside = held_out(F.col("doc_id"), 4, 2)
    return identify(docs, learn(docs.where(~aside))).select(
        "doc_id", aside.alias("held_out"), "lang_pred", "score"
    )
