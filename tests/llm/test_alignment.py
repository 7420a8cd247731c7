"""Token alignment against a plain walk over both tokenizations, on small rows made up for the test."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitalgrid.llm import alignment
from vitalgrid.llm.tokens import byte_symbols

TEXTS = [
    None, "", " ", "  ", "a", "hello world ", " hi  there", "a\n \n b\t", "▁x", "Être naïve, l’été", "<|endoftext|> <s>",
    "漢字かな交じり文", "12345 67.89", "x" * 700, " " * 120_000 + "end", "the the the", "hello world ", "\x00 \x7f é́",
]


def ends(tokens):
    at, out = 0, {}
    for n, token in enumerate(tokens):
        at += len(token)
        out[at] = n
    return out


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = {symbol: byte for byte, symbol in byte_symbols().items()}
    rows, counts = {}, Counter()
    for n, text in enumerate(texts):
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [
            [bytes(values[c] for c in first.id_to_token(i)) for i in a],
            [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
             else second.id_to_piece(i).replace("▁", " ").encode() for i in b],
        ]
        if not text or any(b"".join(part) != f" {text}".encode() for part in parts):
            rows[n] = (0, 0, [], [])
            continue
        at, groups, links = [0, 0], [], []
        sides = list(map(ends, parts))
        for end in sorted(sides[0].keys() & sides[1].keys()):
            stop = [side[end] + 1 for side in sides]
            groups.append(",".join(map(str, a[at[0] : stop[0]])) + "|" + ",".join(map(str, b[at[1] : stop[1]])))
            links.append((a[stop[0] - 1], b[stop[1] - 1]))
            at = stop
        counts.update(links)
        rows[n] = (len(a), len(b), groups, links)
    best = Counter()
    for (_, b), times in counts.items():
        best[b] = max(best[b], times)
    return {
        n: (a, b, len(g), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links), ";".join(g))
        for n, (a, b, g, links) in rows.items()
    }


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 20])
def test_groups_and_counts(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, first int")
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align(docs.repartition(3)).collect()}
    assert got == expected(TEXTS)
    assert got[8] == (0, 0, 0, 0, 0, "")
    assert alignment.align(docs.limit(0)).count() == 0


def test_galloping_finds_all_common_values():
    rng = np.random.default_rng(4)
    for sizes in [(0, 5), (1, 1), (3, 900), (900, 3), (400, 500), (1000, 1000)]:
        a, b = (np.unique(rng.integers(0, 1500, size)) for size in sizes)
        i, j = alignment.common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()
