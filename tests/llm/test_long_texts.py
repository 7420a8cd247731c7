"""Long and unusual texts: the same results, with time and memory in bounds."""

import random
import re
import time
import tracemalloc

import numpy as np

from vitalgrid.llm import language
from vitalgrid.llm.secret_scan import candidates
from vitalgrid.llm.token_counts import leaves


def test_loose_matches_beside_strict_ones_are_left_out():
    rng = random.Random(4)
    # made-up credentials, beside and inside each other
    pieces = ["token=", "secret: ", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "xY9" * 8, " ", "\n", "-", "word", "+"]
    for _ in range(400):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        found = candidates(text)
        strict = [(start, end) for start, rank, end, _ in found if rank < 3]
        loose = {
            (m.start(), m.end()) for m in re.finditer("[A-Za-z0-9+/_-]{20,}", text)
            if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
            and not any(start < m.end() and m.start() < end for start, end in strict)
        }
        assert {(start, end) for start, rank, end, _ in found if rank == 3} == loose


def test_time_does_not_grow_with_the_square_of_the_length():
    line, keys = "word " * 2_000_000, "xY9xY9xY9xY9xY9xY9xY9 0123456789abcdef0 " * 40_000  # made-up keys
    began = time.process_time()
    assert "".join(leaves(line)) == line
    assert len(candidates(keys)) == 80_000
    assert time.process_time() - began < 5


def test_vectors_do_not_depend_on_how_many_runs_are_bound_at_once(monkeypatch):
    texts = ["el niño come pan", "", "7 8", "这是一个测试文本", "a"]
    whole = language.Profiles(64).of(texts)
    monkeypatch.setattr(language, "RUNS_AT_ONCE", 3)
    assert np.array_equal(language.Profiles(64).of(texts), whole)
    assert whole[0].any() and not whole[1].any() and not whole[2].any()


def test_many_different_letters_stay_within_memory():
    rng = np.random.default_rng(1)
    text = "".join(map(chr, rng.integers(0x4E00, 0x9FFF, 500_000)))
    tracemalloc.start()
    language.Profiles().of([text[:250_000], *(text[at : at + 1000] for at in range(250_000, 500_000, 1000))])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
