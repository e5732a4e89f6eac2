"""Fitted models: held-out accuracy, and the lattice against all segmentations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcut.llm.language_model import Lattice, text_likelihood
from shelfcut.llm.byte_level import tokenizer_file
from shelfcut.llm.quality import fit_quality, score_quality
from shelfcut.llm.toxicity import fit_toxicity, score_toxicity


def made_up_texts(n=600):
    """Random words; bad texts shout, and toxic ones hold one insult (made up for the test)."""
    dice = random.Random(8)
    vocabulary = ["".join(dice.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(n):
        words = [dice.choice(vocabulary) + dice.choice(["", "", "."]) for _ in range(dice.randint(5, 60))]
        good, toxic = dice.random() < 0.7, dice.random() < 0.3
        if toxic:
            words[dice.randrange(len(words))] = dice.choice(["idiot", "idiots."])
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), int(good), int(toxic)))
    return rows + [(n, None, 1, 0), (n + 1, "", 1, 0)]


@pytest.mark.parametrize("label", ["good", "toxic"])
def test_held_out_accuracy(spark, label):
    frame = spark.createDataFrame(made_up_texts(), "doc_id long, text string, good int, toxic int")
    sample = frame.where("doc_id % 3 > 0").select("text", F.col(label).alias("label"))
    if label == "good":
        scored = score_quality(frame, fit_quality(frame, sample), carry=("doc_id", label))
    else:
        scored = score_toxicity(frame, fit_toxicity(sample), carry=("doc_id", label))
    rows = scored.where("row.doc_id % 3 = 0 and row.doc_id < 600").collect()
    assert np.mean([(r.score >= 0.5) == r.row[label] for r in rows]) > 0.95
    assert scored.where("score between 0 and 1").count() == 602


def test_lattice_adds_up_all_segmentations():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b"ba", b"aba"]
    chances = np.array([0.1, 0.2, 0.1, 0.2, 0.1, 0.2, 0.1])

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(x):]) for x, p in zip(pieces, chances) if text.startswith(x))

    words = [b"a", b"ab", b"abab", b"bbaba"]
    assert np.allclose(Lattice(pieces, np.log(chances)).word_scores(words), [math.log(total(b" " + w)) for w in words])


def test_lattice_uses_pieces_of_any_length():
    pieces = [b" ", b"a", b"b", b"ab", b"abababab", b"ababababab", b" ababababababab", b"bababababababababababa"]
    chances = np.array([0.1, 0.1, 0.1, 0.1, 0.2, 0.2, 0.1, 0.1])

    def cuts(text):
        """Every segmentation, as a list of pieces."""
        return [[]] if not text else [[i, *rest] for i, x in enumerate(pieces) if text.startswith(x) for rest in cuts(text[len(x):])]

    words = [b"ab", b"ab" * 5, b"ab" * 7, b"ab" * 8 + b"b", b"b" + b"ab" * 5]
    scores, counts = [], np.zeros(len(pieces))
    for word in words:
        ways = cuts(b" " + word)
        weights = np.array([chances[way].prod() for way in ways])
        scores.append(math.log(weights.sum()))
        for way, weight in zip(ways, weights / weights.sum()):
            np.add.at(counts, way, weight)
    lattice = Lattice(pieces, np.log(chances))
    assert np.allclose(lattice.word_scores(words), scores)
    assert np.allclose(lattice.expected_counts(words), counts)


def test_likelihood_rows(spark):
    rows = [(1, "the cat", "x"), (1, "the cat", "x"), (2, None, None), (3, "The dog", "x"), (None, "", "y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = text_likelihood(frame, F.col("doc_id") < 3, tokenizer_file("byte_bpe_multi_50k.tiktoken"), "lang").collect()
    got = sorted((r.row.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in out)
    base = lambda *counts: round(sum(math.log10((c + 0.5) / (7 + 0.5 * 4)) for c in counts), 9)
    assert got == [(0, 1, 1, 7, base(3)), (1, 3, 3, 7, base(2, 2, 3)), (1, 3, 3, 7, base(2, 2, 3)), (2, 1, 1, 7, base(3)), (3, 3, 2, 7, base(2, 0, 3))]
    assert all(r.score < 0 for r in out)


def test_long_unseen_words_cost_by_their_length(spark):
    rows = [(1, "the cat"), (2, "漢字" * 200), (3, "漢字" * 400), (4, "漢字" * 800)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("x"))
    for learn in (F.col("doc_id") == 1, F.lit(False)):
        out = text_likelihood(frame, learn, tokenizer_file("byte_bpe_multi_50k.tiktoken"), "lang").collect()
        score = {r.row.doc_id: r.score for r in out}
        assert all(map(math.isfinite, score.values()))
        assert score[2] < -400 and math.isclose((score[4] - score[3]) / (score[3] - score[2]), 2, rel_tol=0.01)
