"""Language filters: what they contain, and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfcut.llm.language_id import LanguageFilters, fit_languages, grams, identify_languages


def test_byte_sequences_stay_within_their_text():
    gram, first = grams(pa.array(["Ab1", None, "é", ""]))
    assert first.tolist() == [0, 2, 2, 3, 3]
    assert [int(g).to_bytes(4, "little") for g in gram] == [b" ab ", b"ab  ", " é ".encode()]


def made_up_texts(languages, n, dice):
    """Texts from invented languages, each with syllables of its own and some that all share."""
    rows = []
    for language in range(languages):
        own = ["".join(dice.choice("abcdefghijklmnoprstuvé") for _ in range(3)) for _ in range(40)]
        for _ in range(n):
            words = ["".join(dice.choice(own if dice.random() < 0.7 else ["ion", "ent", "a"]) for _ in range(dice.randint(1, 4))) for _ in range(dice.randint(3, 50))]
            rows.append((len(rows), " ".join(words).capitalize(), f"l{language:02d}"))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up_texts(70, 30, random.Random(2))  # more languages than fit into one word
    odd = [(-1, None, "l00"), (-2, "", "l01"), (-3, "12 + 3!", "l02"), (-4, "漢字漢字", None)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    filters = fit_languages(frame, F.col("doc_id") % 3 != 0)
    assert sorted(filters.languages) == [f"l{i:02d}" for i in range(70)]
    out = {r.row.doc_id: r for r in identify_languages(frame, filters, carry=("doc_id", "score")).collect()}
    assert len(out) == len(rows) + len(odd)
    assert np.mean([out[i].language == lang for i, _, lang in rows if i % 3 == 0]) > 0.95
    assert all(0 <= r.score <= 1 for r in out.values())
    assert [(out[i].language, out[i].score) for i in (-1, -2, -3)] == [("und", 0)] * 3
    assert out[-4].language in filters.languages and out[-4].score == 0


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    filters = fit_languages(frame, F.lit(True))
    assert isinstance(filters, LanguageFilters) and filters.languages == []
    assert [(r.language, r.score) for r in identify_languages(frame, filters).collect()] == [("und", 0)]
    assert identify_languages(frame.limit(0), filters).count() == 0
