"""Exact similarity join of documents by the words they share in runs.

Two documents link when their sets of word runs (shingles) have a Jaccard
similarity of at least the threshold. The work has three steps:

1. Candidates. A linked pair differs in a bounded number d of shingles. With the
   shingles dealt into more than d parts, all but d parts are equal in both, so
   documents with fewer parts in common with others are done.
2. Search. Candidates that hang together are searched in blocks as a
   T-occurrence problem: a document's partners are those that occur at least T
   times in the inverted lists of its shingles. Short lists are merged, and long
   ones are only probed for what the short ones leave (DivideSkip).
3. Components of the links that were found.

In a group too large for one block, the blocks first link within themselves and
with the group's first document. Only documents that are not connected with it
by then travel to the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.llm.components import components
from vitalgrid.llm.storage import joinable, read_table, stored
from vitalgrid.llm.words import chunks, hashed_runs, hashed_words, mixed

#: Similarity from which on documents link, in percent.
THRESHOLD = 85
#: Words of a shingle.
SHINGLE = 4
#: Shingles of one block of a candidate group, about.
BLOCK_SHINGLES = 400_000


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of each text in ascending order, and where each text's start.

    A text with fewer words than a shingle has one, its whole sequence."""
    words, bounds = hashed_words(texts, lower=True)
    runs = hashed_runs(words, shingle)
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[: len(runs)] == owner[shingle - 1 :] if len(runs) else np.zeros(0, bool)
    hashes, owners = [runs[whole]], [owner[: len(runs)][whole]]
    for length in range(1, shingle):
        short = np.flatnonzero(counts == length)
        if len(short):
            hashes.append(hashed_runs(words, length)[bounds[short]] + np.uint64(length))
            owners.append(short)
    hashes, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def size_classes(size: int, threshold: int) -> list[tuple[int, int]]:
    """(number, largest size) of the classes that a set of ``size`` belongs to.

    Sizes of a linked pair lie within the threshold of each other. So a partner is
    in the same class or the next, and a set belongs to both where one could be."""
    number, top = 0, 4
    while top < size:
        number, top = number + 1, -(-top * 100 // threshold)
    here = (number, top)
    if size * 100 < (top + 1) * threshold:
        return [here]
    return [here, (number + 1, -(-top * 100 // threshold))]


def signatures(hashes: np.ndarray, threshold: int) -> list[tuple[np.ndarray, int, int]]:
    """Signatures of one set by size class, with the class and how many a partner shares at least.

    A set is dealt into parts by hash. A pair within the threshold differs in at most
    ``differing`` shingles and so in as many parts, and all others are equal. Only
    parts with two shingles or more count, as single ones are common by chance. A
    set with too few of those to be sure of a shared one lists all its parts."""
    found, size = [], len(hashes)
    for number, top in size_classes(size, threshold):
        pair = min(2 * top, size + size * 100 // threshold)
        differing = pair * (100 - threshold) // (100 + threshold)
        most = 2 * top * (100 - threshold) // (100 + threshold)
        parts = most * 3 // 2 + 2 if most else 1
        part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        at = np.flatnonzero(np.diff(part, prepend=-1))  # hashes ascend, and so do their parts
        label = np.uint64(number << 32)
        values = mixed(np.add.reduceat(mixed(hashes, 7), at) ^ (label + part[at].astype(np.uint64)), 8)
        strong = np.diff(at, append=size) > 1
        least = int(strong.sum()) - differing
        if least > 0:
            values = values[strong]
        else:
            empty = np.setdiff1d(np.arange(parts), part).astype(np.uint64)
            values = np.concatenate([values, mixed(label + empty, 9)])
        found.append((values, number, max(least, 1)))
    return found


def described(rows: DataFrame, shingle: int) -> DataFrame:
    """Set size and 128-bit digest of the set of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunks(batch.column(1)):
                hashes, bounds = shingle_sets(batch.column(1)[start:end], shingle)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes, s))]) for s in (1, 2)]
                high, low = ((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64) for total in sums)
                sizes = pa.array(np.diff(bounds).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], sizes, pa.array(high), pa.array(low)],
                    ["doc_id", "n_shingles", "high", "low"],
                )

    return rows.mapInArrow(describe, "doc_id long, n_shingles long, high long, low long")


def candidate_links(rows: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """Links (a, b) that hold together all documents which may have a partner.

    A document stays if enough of its signatures occur elsewhere, and is linked with
    the smallest document that has each. Documents that a task sees together are
    linked in the task, and only the smallest of them meets the rest of the corpus.
    So its links to other tasks stay too if a document that stays depends on them."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, end in chunks(batch.column(1)):
                hashes, bounds = shingle_sets(batch.column(1)[start:end], shingle)
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                made = [(i, *x) for i in full for x in signatures(hashes[bounds[i] : bounds[i + 1]], threshold)]
                source, parts, numbers, least = zip(*made, strict=True)
                values = np.concatenate(parts).view(np.int64)
                of = np.repeat(np.arange(len(made)), [len(part) for part in parts])
                owner = ids[start:end][list(source)]
                order = np.lexsort((owner[of], values))
                values, of = values[order], of[order]
                first = np.ones(len(values), bool)
                first[1:] = values[1:] != values[:-1]
                group = np.cumsum(first) - 1
                shared = np.bincount(group)[group] > 1
                leader = owner[of[np.flatnonzero(first)[group]]]
                near, times = np.unique(np.stack([of[~first], leader[~first]]), axis=1, return_counts=True)
                # A settled link gets a value of its own, so that it meets no others.
                own = mixed(mixed(near[0].view(np.uint64)) ^ near[1].view(np.uint64)).view(np.int64)
                order = np.flatnonzero(first)[np.argsort(of[first], kind="stable")]  # equal ids in a row pack well
                of = np.concatenate([of[order], near[0]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([values[order], own])),
                        pa.array(owner[of]),
                        pa.concat_arrays([pa.nulls(len(order), pa.int64()), pa.array(near[1])]),
                        pa.array(np.concatenate([shared[order].astype(np.int32), times.astype(np.int32)])),
                        pa.array(np.array(numbers, np.int32)[of]),
                        pa.array(np.array(least, np.int32)[of]),
                    ],
                    ["value", "a", "b", "times", "class", "least"],
                )

    found = rows.where("doc_id IS NOT NULL").mapInArrow(
        gather, "value long, a long, b long, times int, class int, least int"
    )
    alike = Window.partitionBy("value")
    shared = stored(
        found.withColumn("smallest", F.min("a").over(alike))
        .withColumn("elsewhere", F.count(F.lit(1)).over(alike) > 1)
        .where("times > 0 OR elsewhere")
        .select(
            "a",
            F.coalesce("b", "smallest").alias("b"),
            F.greatest("times", F.lit(1)).alias("times"),
            "class",
            "least",
            F.col("b").isNotNull().alias("settled"),
        )
        .groupBy("a", "b", "class", "least", "settled")
        .agg(F.sum("times").alias("times"))
    )
    rows = shared.count()
    enough = shared.groupBy("a", "class").agg((F.sum("times") >= F.max("least")).alias("enough")).where("enough")
    kept = shared.join(joinable(enough.select("a").distinct(), rows), "a").where("a <> b").select("a", "b", "settled")
    leaders = kept.where("settled").select(F.col("b").alias("a")).distinct()
    onward = shared.where("NOT settled AND a <> b").join(joinable(leaders, rows), "a")
    return kept.select("a", "b").unionByName(onward.select("a", "b")).distinct()


def joined(hashes: np.ndarray, bounds: np.ndarray, threshold: int) -> np.ndarray:
    """The component of each set, as the position of its first member.

    Every set is a T-occurrence query against those before it. Sets that are
    connected already are not compared again."""
    count, sizes = len(bounds) - 1, np.diff(bounds)
    shingles, rank = np.unique(hashes, return_inverse=True)
    order = np.argsort(rank, kind="stable")
    holder = np.repeat(np.arange(count), sizes)[order]  # inverted lists, one after the other
    starts = np.searchsorted(rank[order], np.arange(len(shingles) + 1))
    postings = rank[order] * count + holder
    label = np.arange(count)
    for query in range(1, count):
        lists = rank[bounds[query] : bounds[query + 1]]
        least = -(-threshold * len(lists) // 100)
        lengths = starts[lists + 1] - starts[lists]
        lists = lists[np.argsort(-lengths, kind="stable")]
        skipped = min(least - 1, int(least / (0.01 * math.log2(lengths.max(initial=1)) + 1)))
        long, short = lists[:skipped], lists[skipped:]
        merged = np.concatenate([holder[starts[i] : starts[i + 1]] for i in short])
        times = np.bincount(merged[merged < query], minlength=query)
        left = np.flatnonzero((times >= least - skipped) & (label[:query] != label[query]))
        if not len(left):
            continue
        probes = long[None, :] * count + left[:, None]
        place = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
        shared = times[left] + (postings[place] == probes).sum(axis=1)
        for other in left[100 * shared >= threshold * (sizes[left] + sizes[query] - shared)]:
            low, high = sorted((label[other], label[query]))
            label[label == high] = low
    return label


def search(texts: DataFrame, keys: list[str], shingle: int, threshold: int) -> DataFrame:
    """Links (a, b) from each document to the smallest one that it is connected with under the same keys."""

    def within(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id").combine_chunks()
        ids = group["doc_id"].to_numpy()
        hashes, bounds = shingle_sets(group["text"].combine_chunks(), shingle)
        first = ids[joined(hashes, bounds, threshold)]
        return pa.table({"a": ids[first != ids], "b": first[first != ids]})

    return texts.select(*keys, "doc_id", "text").groupBy(*keys).applyInArrow(within, "a long, b long")


def links(rows: DataFrame, sets: DataFrame, shingle: int, threshold: int) -> DataFrame:
    """Links that connect all documents which the threshold connects; equal sets send one document."""
    groups = components(candidate_links(rows, shingle, threshold))
    candidates = groups.count()
    firsts = sets.groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    members = joinable(groups, candidates).join(firsts, groups["node"] == firsts["doc_id"]).select("component", "doc_id", "size")
    sizes = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("members"), F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    members = stored(
        members.join(joinable(sizes.where("members > 1"), candidates), "component").select(
            "component", "doc_id", "size", "blocks", block.alias("block")
        )
    )
    # Both searches below read the candidates' texts alone, so all texts are looked through once.
    texts = stored(rows.join(joinable(members.select("doc_id")), "doc_id", "left_semi"))
    # The first document of a group goes to each of its blocks.
    everywhere = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    placed = members.where("doc_id <> component").select("component", "block", "doc_id").unionByName(
        members.where("doc_id = component").select("component", everywhere, "doc_id")
    )
    found = stored(search(texts.join(joinable(placed), "doc_id"), ["component", "block"], shingle, threshold))

    apart = members.where("blocks > 1 AND doc_id <> component").join(
        joinable(found.select(F.col("a").alias("doc_id"), "b")), "doc_id", "left"
    )
    apart = stored(apart.where("b IS NULL OR b <> component").drop("b"))
    if apart.isEmpty():
        return found
    parts = apart.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    parts = joinable(parts)
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part")
    queries = apart.join(parts, "component").select("component", "doc_id", everywhere, part)
    against = members.join(parts, "component").select(
        "component", "doc_id", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    across = texts.join(joinable(stored(queries.unionByName(against).distinct())), "doc_id")
    return found.unionByName(search(across, ["component", "block", "part"], shingle, threshold))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Group documents that are connected by a similarity of ``threshold`` percent or more.

    A document's set holds its different runs of ``shingle`` words, A-Z taken as
    a-z; with fewer words it holds the whole sequence. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id that the document is
    connected with, its own included.

    A text that is NULL or has no word has an empty set and links with nothing. Ids
    must be whole numbers; rows that repeat an id are one document in the
    search, and a row without an id joins the documents with an equal set."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(described(rows, shingle))
    some = sets.where("n_shingles > 0")
    connected = components(links(rows, some, shingle, threshold))
    firsts = some.groupBy("high", "low").agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(joinable(connected), firsts["first"] == connected["node"], "left").select(
        "high", "low", F.coalesce("component", "first").alias("component_id")
    )
    columns = ("doc_id", "n_shingles", "component_id")
    none = sets.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return some.join(joinable(firsts, sets.count()), ["high", "low"]).select(*columns).unionByName(none.select(*columns))


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """The rows of ``docs``, one for each group of similar documents, with all their columns.

    The smallest id of a group stays. Rows without an id stay too."""
    groups = similar_documents(docs, id_col, text_col, shingle, threshold)
    # Once stored, the ids have a known size, and Spark sends them to the texts where they are few.
    dropped = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped_id")))
    return docs.join(joinable(dropped), docs[id_col] == dropped["_dropped_id"], "left_anti")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts in the ``documents`` table."""
    return similar_documents(read_table(spark, folder, "documents"))
