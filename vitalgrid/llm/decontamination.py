"""Benchmark decontamination by q-gram lemma filtering.

A passage of m characters that was copied with at most k edits still shares at
least m + 1 - q - k * q of its q-grams with the copy, all on diagonals that lie
at most k apart. So shared q-grams are counted in overlapping diagonal bands,
bands below that number are ruled out, and only what is left is aligned, within
its band. The filter loses no passage within the edit budget.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.llm.storage import read_table

#: Characters of a q-gram.
Q = 12
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.05
#: Benchmark characters that travel with one pass over the documents.
BLOCK_CHARACTERS = 2_000_000
#: Document characters filtered at once.
CHUNK = 1 << 17
_FILTER_BITS = 22
#: Stands where there is no character.
NOTHING = 0xFFFFFFFF


def folded(text: str | None) -> str:
    """Lower case, one character for each character."""
    text = text or ""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q characters from each position on, built from halves."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    one = codes.astype(np.uint64)
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    four = two[:-2] * np.uint64(0xBF58476D1CE4E5B9) + two[2:]
    eight = four[:-4] * np.uint64(0x94D049BB133111EB) + four[4:]
    return (eight[:-4] * np.uint64(0xD6E8FEB86659FD93) + four[8:]) * np.uint64(0xFF51AFD7ED558CCD)


def align(passage: np.ndarray, region: np.ndarray, width: int) -> tuple[int, int, int]:
    """Fewest edits between ``passage`` and any part of ``region`` on diagonals 0 to
    ``width``; returns the edits, and the part's start and end in the region.

    A cell holds its edits in the upper digits and the part's start in the lower
    ones, so both come out of the same minimum."""
    scale = len(region) + 1
    steps = np.arange(width + 1, dtype=np.int64) * scale
    cells = np.arange(width + 1, dtype=np.int64)
    for i, character in enumerate(passage):
        changed = cells + (region[i : i + width + 1] != character) * scale
        changed[:-1] = np.minimum(changed[:-1], cells[1:] + scale)
        cells = np.minimum.accumulate(changed - steps) + steps
    best = int(cells.argmin())
    return int(cells[best] // scale), int(cells[best] % scale), len(passage) + best


class Passages:
    """The q-grams of a block of benchmark items, and the search for them."""

    def __init__(self, items: list[tuple[object, str]]):
        texts = [(item, folded(text)) for item, text in items]
        self.ids = [item for item, text in texts if len(text) >= Q]
        self.codes = [code_points(text) for _, text in texts if len(text) >= Q]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        # The lemma needs at least one shared q-gram, which bounds the edits of short items.
        self.budget = np.minimum((sizes * EDIT_RATE).astype(np.int64), (sizes - Q) // Q)
        self.shared = sizes + 1 - Q - self.budget * Q
        self.width = np.maximum(self.budget, 1)
        hashes = [gram_hashes(c) for c in self.codes]
        order = np.argsort(every := np.concatenate([np.zeros(0, np.uint64), *hashes]), kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(h)) for h in hashes]])[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.longest = int(sizes.max(initial=0))
        # Between texts that are searched together; crossing it costs more than any budget.
        self.gap = np.full(int(self.budget.max(initial=0)) + 1, NOTHING, np.uint32)

    def bands(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal) of each band with enough shared q-grams."""
        grams = gram_hashes(codes)
        at = np.flatnonzero(self.maybe[(grams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)])
        first = np.searchsorted(self.hashes, grams[at], "left")
        times = np.searchsorted(self.hashes, grams[at], "right") - first
        if not times.any():
            return []
        ends = np.cumsum(times)
        posting = np.arange(ends[-1]) - np.repeat(ends - times - first, times)
        item = self.item[posting]
        diagonal = np.repeat(at, times) - self.place[posting] + self.longest
        band = diagonal // self.width[item]
        count = len(codes) + self.longest + 2
        # A band spans two widths and starts at every width, so each q-gram counts in two of them.
        keys, shared = np.unique(np.concatenate([item * count + band, item * count + band - 1]), return_counts=True)
        enough = shared >= self.shared[keys // count]
        return [
            (int(i), int(b * self.width[i] - self.longest))
            for i, b in zip(keys[enough] // count, keys[enough] % count, strict=True)
        ]

    def search(self, codes: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the closest copy in each band that has one."""
        exact: dict[int, int] = {}  # start of the last copy without an edit, by item
        for item, diagonal in self.bands(codes):
            passage, width = self.codes[item], 2 * int(self.width[item])
            if item in exact and diagonal <= exact[item] <= diagonal + width:
                continue  # bands overlap, and this one holds a copy that is found already
            region = np.full(len(passage) + width, NOTHING, np.uint32)
            here = codes[max(diagonal, 0) : max(diagonal + len(region), 0)]
            region[max(-diagonal, 0) :][: len(here)] = here
            edits, start, end = align(passage, region, width)
            if edits == 0:
                exact[item] = diagonal + start
            if edits <= self.budget[item]:
                yield item, max(diagonal + start, 0), min(diagonal + end, len(codes)), edits

    def find(self, texts: Iterable[str | None]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, end, edits) of the closest copy of each item in each text.

        Short texts are searched together, and long ones in overlapping segments."""
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        parts: list[np.ndarray] = []
        sources: list[tuple[int, int]] = []  # text and offset in it of each part
        starts = [0]

        def search() -> None:
            for item, start, end, edits in self.search(np.concatenate(parts)) if parts else ():
                # Where a copy lacks its first or last characters, it may reach into a gap, but its middle never does.
                part = bisect_right(starts, (start + end) // 2) - 1
                text, offset = sources[part]
                first, last = starts[part], starts[part + 1] - len(self.gap)
                found = (edits, offset + max(start, first) - first, offset + min(end, last) - first)
                best[text, item] = min(best.get((text, item), found), found)

        for i, text in enumerate(texts):
            text = folded(text)
            for at in range(0, len(text), CHUNK):
                parts += [code_points(text[at : at + CHUNK + 2 * self.longest]), self.gap]
                sources.append((i, at))
                starts.append(starts[-1] + len(parts[-2]) + len(self.gap))
                if starts[-1] >= CHUNK:
                    search()
                    parts, sources, starts = [], [], [0]
        search()
        return [(text, item, start, end, edits) for (text, item), (edits, start, end) in sorted(best.items())]


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        if row["text"]:
            block.append((row["item_id"], row["text"]))
            size += len(row["text"])
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    yield block


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Benchmark passages in whole texts, regardless of case and within the edit budget.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``,
    ``start`` and ``end`` in code points, and ``edits``, once for each row and item
    that it holds, at its closest copy. Items shorter than a q-gram are not looked
    for; NULL and empty texts hold nothing. A benchmark beyond one block takes one
    pass over the documents for each block."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    doc_kind = rows.schema["doc_id"].dataType.simpleString()
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_kind}, item_id {item_kind}, start long, end long, edits int"

    def search(block: list[tuple[object, str]]) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(block)
            for batch in batches:
                found = passages.find(text.as_py() for text in batch.column(1))
                if found:
                    row, item, start, end, edits = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(row)),
                            pa.array([passages.ids[i] for i in item]),
                            pa.array(start, pa.int64()),
                            pa.array(end, pa.int64()),
                            pa.array(edits, pa.int32()),
                        ],
                        ["doc_id", "item_id", "start", "end", "edits"],
                    )

        return rows.mapInArrow(find, schema)

    return reduce(DataFrame.unionByName, map(search, blocks(items)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns."""
    at = docs.columns.index(text_col)

    def without(docs: DataFrame, block: list[tuple[object, str]]) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(block)
            for rows in batches:
                clean = np.ones(rows.num_rows, bool)
                clean[[hit[0] for hit in passages.find(text.as_py() for text in rows.column(at))]] = False
                yield rows.filter(pa.array(clean))

        return docs.mapInArrow(keep, docs.schema)

    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    return reduce(without, blocks(items), docs)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table found in the ``documents`` table."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
