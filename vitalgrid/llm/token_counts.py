"""Token counts that follow edits without encoding whole texts again.

A text is cut at white space into leaves of some hundred characters. Over the
leaves stands a segment tree of characters and tokens. An edit is found by
descending the tree, only the leaves that it touches are encoded again, together
with a neighbour where a word may have grown across the border, and the sums
above them are brought up to date.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.tokens import WordIds, read_tokenizer, word_ids

#: Characters of a leaf, about.
LEAF = 512
TREE = "struct<characters:array<int>,tokens:array<int>>"
_SUMS = pa.struct([("characters", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


_BREAK = re.compile("[ \n]")


def leaves(text: str) -> list[str]:
    """Cut a text before white space, every ``LEAF`` characters or at the next chance."""
    cuts = [0]
    while len(text) - cuts[-1] > LEAF:
        at = cuts[-1] + LEAF
        end = _BREAK.search(text, at)
        if end is None:
            break
        cuts.append(end.start())
    return [text[start:end] for start, end in zip(cuts, [*cuts[1:], len(text)], strict=True)]


class TokenTree:
    """Sums of characters and tokens; node 1 is the root, and node i has 2i and 2i + 1 below it."""

    def __init__(self, characters: list[int], tokens: list[int]):
        self.characters, self.tokens = characters, tokens
        self.first_leaf = len(characters) // 2

    @classmethod
    def of(cls, parts: list[str], words: WordIds) -> TokenTree:
        size = 1 << max(0, len(parts) - 1).bit_length()
        tree = cls([0] * (2 * size), [0] * (2 * size))
        for i, part in enumerate(parts, size):
            tree.characters[i], tree.tokens[i] = len(part), len(words.encode(part)) // 4
        for i in range(size - 1, 0, -1):
            tree.add_up(i)
        return tree

    def add_up(self, node: int) -> None:
        for sums in (self.characters, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, offset: int) -> tuple[int, int]:
        """The leaf that holds the character at ``offset``, or the last one, and where it starts."""
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if offset >= start + self.characters[node] and self.characters[node + 1]:
                start += self.characters[node]
                node += 1
        return node - self.first_leaf, start

    def replace(self, leaf: int, characters: int, tokens: int) -> None:
        node = leaf + self.first_leaf
        self.characters[node], self.tokens[node] = characters, tokens
        while node > 1:
            node //= 2
            self.add_up(node)


def edit(parts: list[str], tree: TokenTree, start: int, length: int, text: str, words: WordIds) -> int:
    """Replace ``length`` characters from ``start`` on by ``text``; returns the characters encoded again.

    Positions beyond the end mean the end. The characters on either side of the
    edit belong to the region, so a word that grows across a leaf's border is
    encoded as one."""
    size = tree.characters[1]
    start = min(max(start, 0), size)
    end = min(start + max(length, 0), size)
    first, first_start = tree.leaf_at(max(start - 1, 0))
    last, last_start = tree.leaf_at(end)
    region = parts[first][: start - first_start] + text + parts[last][end - last_start :]
    for leaf in range(first, last + 1):
        parts[leaf] = region if leaf == first else ""
        tree.replace(leaf, len(parts[leaf]), len(words.encode(parts[leaf])) // 4)
    return len(region)


def count_edited(
    docs: DataFrame,
    edits_col: str = "edits",
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Token counts of every text before and after its edits, and its tree after them.

    ``edits_col`` is an array of (start, length, text), applied in order, in code
    points of the text as the edits before left it. Returns ``doc_id``,
    ``tokens_before``, ``tokens_after``, ``characters_after``, ``characters_encoded``
    for the edits, and ``tree``. A NULL text is empty, NULL edits are none, and a
    NULL inside an edit counts as 0 or as the empty text. Rows that repeat an id
    are counted each for itself."""
    tokenizer = read_tokenizer(tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for rows in batches:
            before, after, characters, encoded, trees = [], [], [], [], []
            for text, edits in zip(rows.column(1), rows.column(2), strict=True):
                parts = leaves(text.as_py() or "")
                tree = TokenTree.of(parts, words)
                parts += [""] * (tree.first_leaf - len(parts))
                before.append(tree.tokens[1])
                encoded.append(
                    sum(
                        edit(parts, tree, e["start"] or 0, e["length"] or 0, e["text"] or "", words)
                        for e in edits.as_py() or []
                        if e
                    )
                )
                after.append(tree.tokens[1])
                characters.append(tree.characters[1])
                trees.append({"characters": tree.characters, "tokens": tree.tokens})
            counts = [pa.array(x, pa.int64()) for x in (before, after, characters, encoded)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *counts, pa.array(trees, _SUMS)],
                ["doc_id", "tokens_before", "tokens_after", "characters_after", "characters_encoded", "tree"],
            )

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.col(edits_col).cast("array<struct<start:int,length:int,text:string>>").alias("edits"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        count,
        f"doc_id {kind}, tokens_before long, tokens_after long, characters_after long, characters_encoded long, tree {TREE}",
    )
