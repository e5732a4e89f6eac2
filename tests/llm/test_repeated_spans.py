"""Removal of repeated word sequences against a brute-force version."""

import random
import re

from shelfcut.llm.repeated_spans import WINDOW, remove_repeats


def expected(rows):
    """Kept words per row, by comparing every window with a set of those seen."""
    out, seen = [], set()
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_rows():
    """Random words with shared passages at every alignment (made up for the test)."""
    dice = random.Random(5)
    word = lambda: "".join(dice.choice("abcdé") for _ in range(dice.randint(1, 12)))
    passage = [word() for _ in range(60)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "x " * 500), (4, "x\n" * 90 + "end"), (5, " \t ")]
    for i in range(6, 80):
        a, length = dice.randrange(40), dice.choice([5, 19, 20, 21, 33])
        before, after = ([word() for _ in range(dice.randrange(30))] for _ in range(2))
        rows.append((i, dice.choice([" ", "\n", "  "]).join(before + passage[a : a + length] + after)))
    return rows + [(200, rows[40][1]), (201, rows[40][1])]


def test_equals_brute_force(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(tuple(r) for r in remove_repeats(frame).select("row.doc_id", "n_words", "n_removed", "kept").collect())
    assert got == expected(rows)


def test_layout_can_stay(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    frame = spark.createDataFrame([(1, f"a\n\n{passage}"), (2, f"b\n c  {passage}\nd\te ")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in remove_repeats(frame, keep_layout=True).select("row.doc_id", "kept").collect()}
    assert kept == {1: f"a\n\n{passage}", 2: "b\n c  d\te "}


def test_repeated_ids_nulls_and_clashing_names(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(None, passage, 1), (7, passage, 2), (7, passage, 3), (7, "other " + passage, 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, k int")
    out = remove_repeats(frame, carry=("doc_id", "k")).select("row.*", "n_removed").collect()
    assert {r.k: r.n_removed for r in out} == {1: 0, 2: 25, 3: 25, 4: 25}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_id_come_first(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(None, passage, 1), (None, passage, 1), (None, "other " + passage, 1), (-5, passage, 2), (-5, "more " + passage, 2)]
    out = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, k int"), carry=("k",)).select("row.k", "n_removed").collect()
    assert sorted(r.n_removed for r in out if r.k == 1) == [0, 25, 25]
    assert [r.n_removed for r in out if r.k == 2] == [25, 25]
