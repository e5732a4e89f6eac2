"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re

import pyarrow as pa

from corpus_pipeline import drop_near_duplicates
from shelfcut.llm import near_duplicates
from shelfcut.llm.near_duplicates import near_duplicates as group, shingle_sets


def expected(rows):
    """Component of each row by comparing all pairs of sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:])) if len(words) != 1 else {tuple(words)})
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return sorted((doc_id, len(s), rows[find(i)][0]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def made_up_rows():
    """Families of near copies, chains of edits and odd texts (made up for the test)."""
    dice = random.Random(9)
    word = lambda: "".join(dice.choice("abcdefgh") for _ in range(5))
    texts = [None, "", "  ", "word", "Word", "other", "a a a a", "a a"]
    for size in (5, 12, 40, 400):
        for _ in range(4):
            base = [word() for _ in range(size)]
            for step in range(8):
                texts.append(" ".join(base))
                copy = list(base)
                for _ in range(max(1, size // dice.choice([8, 15, 40]))):
                    copy[dice.randrange(size)] = word()
                if step % 3:
                    base = copy
                texts.append(" ".join(copy))
    return list(enumerate(texts))


def groups(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return sorted(tuple(r) for r in group(frame).select("row.doc_id", "n_shingles", "component").collect())


def test_equals_brute_force(spark):
    rows = made_up_rows()
    assert groups(spark, rows) == expected(rows)


def test_small_blocks_find_the_same(spark, monkeypatch):
    rows = made_up_rows()[:80]
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert groups(spark, rows) == expected(rows)


def test_repeated_rows_and_nulls(spark):
    rows = [(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, None), (5, "x y")]
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, groups_unsorted(spark, rows)), key=key) == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 0, None), (5, 1, 5)], key=key)


def groups_unsorted(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return group(frame).select("row.doc_id", "n_shingles", "component").collect()


def test_empty_table(spark):
    assert groups(spark, []) == []


def test_scattered_changes_stay_in_the_corpus(spark):
    words = [f"w{i}" for i in range(200)]
    changed = [f"new{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    moved = [*words[:-1], "end"]
    docs = spark.createDataFrame(list(enumerate(map(" ".join, [words, changed, moved]))), "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [0, 1]
    assert groups(spark, [tuple(r) for r in docs.collect()]) == [(0, 199, 0), (1, 199, 0), (2, 199, 0)]


def test_short_and_empty_texts_of_a_batch():
    sets, offsets = shingle_sets(pa.array([None, "a b c d e f", "a b", "A b", "a b c", ""]), 5)
    assert offsets.tolist() == [0, 0, 2, 3, 4, 5, 5]
    assert sets[2] == sets[3] and len(set(sets.tolist())) == 4
