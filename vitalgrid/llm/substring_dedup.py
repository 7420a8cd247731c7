"""Removal of repeated passages by level-wise doubling.

A passage of 20 words can only repeat if the 10-word windows in it do. So the
first level looks at windows of half the length, and there only at the one with
the smallest hash in each passage, about a sixth of all. Windows found in one
place only end the search there; the others are extended to twice the length,
where the earliest occurrence of each passage is kept and later ones go.

Occurrences that a task sees more than once are settled in the task. Only one of
them is compared with the rest of the corpus, so a passage that a third of all
documents hold costs one row for each megabyte of text; the others travel as one
list for each document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table
from vitalgrid.llm.words import chunks, hashed_runs, hashed_words

#: Words of a passage whose later occurrences are removed; an even number.
WINDOW = 20
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_within(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` hashes in a row, the first of equal ones."""
    best, at, span = hashes, np.arange(len(hashes)), 1
    while span < width:
        step = min(span, width - span)
        later = best[step:] < best[: len(best) - step]
        at = np.where(later, at[step:], at[: len(at) - step])
        best = np.where(later, best[step:], best[: len(best) - step])
        span += step
    return at


def anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half-length windows that stand for the passages of several texts.

    Returns each anchor's hash and position, and for every passage (by its first
    word) the position of its anchor, or -1 where a text ends within it."""
    halves = hashed_runs(words, window // 2)
    if len(words) < window:
        return halves[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    of_passage = smallest_within(halves, window - window // 2 + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    of_passage = np.where(text[: len(of_passage)] == text[window - 1 :], of_passage, -1)
    at = np.unique(of_passage[of_passage >= 0])
    return halves[at], at, of_passage


def first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row is the first with its keys, and whether it has equals."""
    order = np.lexsort(keys[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([key[order][1:] != key[order][:-1] for key in keys])
    sizes = np.diff(np.append(np.flatnonzero(new), len(order)))
    first, shared = np.empty(len(order), bool), np.empty(len(order), bool)
    first[order], shared[order] = new, np.repeat(sizes > 1, sizes)
    return first, shared


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


#: Columns of found windows beside their hashes: one place, or all places of a document that are settled.
FOUND = "doc_id long, at int, repeated boolean, settled boolean, places array<int>"


def found_batch(hashes: list[np.ndarray], *columns: pa.Array) -> pa.RecordBatch:
    names = ["high", "low"][: len(hashes)] + ["doc_id", "at", "repeated", "settled", "places"]
    return pa.RecordBatch.from_arrays([*map(signed, hashes), *columns], names)


def candidates(hashes: list[np.ndarray], ids: np.ndarray, at: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    """A row for each window that is compared with those of other tasks."""
    none = pa.nulls(len(at), pa.list_(pa.int32()))
    return found_batch(
        hashes, pa.array(ids), pa.array(at.astype(np.int32)), pa.array(repeated), pa.array(np.zeros(len(at), bool)), none
    )


def settled(owner: np.ndarray, ids: np.ndarray, at: np.ndarray, hashes: int) -> pa.RecordBatch:
    """A row for each document with all its places; ``owner`` rises and points into ``ids``.

    The id takes the place of the hashes, so these rows spread over all tasks."""
    different, starts = np.unique(owner, return_index=True)
    places = pa.ListArray.from_arrays(pa.array(np.append(starts, len(at)).astype(np.int32)), pa.array(at.astype(np.int32)))
    doc_ids, true = ids[different].astype(np.int64), pa.array(np.ones(len(different), bool))
    return found_batch([doc_ids] * hashes, pa.array(doc_ids), pa.nulls(len(different), pa.int32()), true, true, places)


def gathered(found: DataFrame) -> DataFrame:
    """All places of each document in one list."""
    lists = F.concat(F.collect_list("at"), F.flatten(F.collect_list("places")))
    return found.groupBy("doc_id").agg(lists.alias("places"))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """Take every word out that lies in a passage which also starts earlier.

    A passage is ``window`` words in a row, compared as they are. Earlier means in a
    document with a smaller id, or before in the same one. Passages are judged on
    the input, not on what is left. Returns ``doc_id``, ``n_words``, ``n_removed``
    and ``text``, the kept words joined by one space.

    A NULL or empty text has no words. Ids must be whole numbers; rows that repeat
    an id are one document to the comparison, so what they share with each other
    stays, and a row without an id is left as it is."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for start, end in chunks(batch.column(1)):
                words, bounds = hashed_words(batch.column(1)[start:end])
                hashes, at, _ = anchors(words, bounds, window)
                text = np.searchsorted(bounds, at, "right") - 1
                first, shared = first_of_each(hashes)
                places = at - bounds[text]
                yield candidates([hashes[first]], ids[start:end][text[first]], places[first], shared[first])
                # The others are known to repeat and need no comparison with other tasks.
                yield settled(text[~first], ids[start:end], places[~first], 1)

    known = rows.where("doc_id IS NOT NULL")
    found = known.mapInArrow(first_level, f"high long, {FOUND}")
    alike = Window.partitionBy("high", "settled")
    repeated = gathered(
        found.withColumn("times", F.count(F.lit(1)).over(alike)).where("repeated OR times > 1")
    )

    def second_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(0).to_numpy()  # a row without an id has no places to look at
            for start, end in chunks(batch.column(1)):
                words, bounds = hashed_words(batch.column(1)[start:end])
                _, _, of_passage = anchors(words, bounds, window)
                places = batch.column(2)[start:end].fill_null([])
                counts = pc.list_value_length(places).to_numpy(zero_copy_only=False).astype(np.int64)
                survives = np.zeros(len(words) + 1, bool)  # the last is what -1 means
                survives[places.flatten().to_numpy() + np.repeat(bounds[:-1], counts)] = True
                at = np.flatnonzero(survives[of_passage])
                high, low = (hashed_runs(words, window, seed)[at] for seed in (1, 2))
                text = np.searchsorted(bounds, at, "right") - 1
                doc, place = ids[start:end][text], at - bounds[text]
                order = np.lexsort((place, doc))
                high, low, doc, place = high[order], low[order], doc[order], place[order]
                first, _ = first_of_each(high, low)
                yield candidates([high[first], low[first]], doc[first], place[first], first[first])
                different, owner = np.unique(doc[~first], return_inverse=True)
                yield settled(owner, different, place[~first], 2)

    # Both joins keep all rows, so Spark shuffles the texts once and reads them twice.
    passages = rows.join(repeated, "doc_id", "left").mapInArrow(second_level, f"high long, low long, {FOUND}")
    earliest = Window.partitionBy("high", "low", "settled").orderBy("doc_id", "at")
    later = gathered(passages.withColumn("place", F.row_number().over(earliest)).where("settled OR place > 1"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words_in, words_out, texts = [], [], []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                words = _WORD.findall(text.as_py() or "")
                words_in.append(len(words))
                if places.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    at = places.values.to_numpy()
                    np.add.at(steps, at, 1)
                    np.add.at(steps, at + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                words_out.append(words_in[-1] - len(words))
                texts.append(" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words_in, pa.int64()), pa.array(words_out, pa.int64()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return rows.join(later, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without repeated passages, with a digest of what is kept."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
