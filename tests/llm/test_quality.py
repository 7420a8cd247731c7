"""Quality votes on rows made up for the test, and on held-out labels."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from vitalgrid.llm import quality


def made_up(n, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiounrstl", k=rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randrange(40, 90))
        good = i % 4 > 0
        rows.append((i, " ".join(text) if good else " | ".join(w.upper() for w in text), good))
    return rows


def test_vote_equals_comparing_with_every_labelled_text(spark):
    rows = made_up(120)
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in rows] + [(500, None, 1.0), (501, "", 1.0), (None, "x", 1.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows[:80]] + [(500, None), (None, True)], "doc_id long, good boolean")
    voters = quality.train(docs, labels)
    got = {r.doc_id: r.score for r in quality.quality(docs.repartition(3), voters, neighbours=7).collect()}
    for i, text, _ in rows:
        place = voters.place(text)
        cosines = [float(place @ v) / float(np.linalg.norm(place)) for v in voters.vectors]
        near = sorted(range(len(cosines)), key=lambda k: -cosines[k])[:7]
        weights = [max(cosines[k], 0) for k in near]
        assert abs(got[i] - sum(w for w, k in zip(weights, near) if voters.good[k]) / sum(weights)) < 1e-3
    assert got[500] == got[501] == 0.75 and len(got) == 123
    assert all((got[i] >= 0.5) == good for i, _, good in rows[80:])
    nothing = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.quality(docs, nothing).collect()} == {0.5}
    assert quality.quality(docs.limit(0), voters).count() == 0


def test_repeated_words_and_long_texts_fill_their_slots():
    text = "word word word word, other " * 30_000
    slots, counts = quality.slot_counts(text)
    whole = sum(len(text.replace("word word word word,", "word \x01 \x01 word,")) - n for n in range(6))
    assert counts.sum() == whole and len(slots) < 200


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = quality.scored_documents(spark, folder).where("held_out").join(labels, "doc_id")
    found = scored.groupBy("quality").agg(F.avg("predicted").alias("kept")).collect()
    kept = {r.quality: r.kept for r in found}
    assert kept[1] >= 0.99 and kept[0] <= 0.1
