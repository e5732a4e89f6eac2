"""Benchmark passages in texts against a brute-force search."""

import random
import re

from shelfcut.llm.contamination import WINDOW, find_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    known = {}
    for item_id, text in items:
        own = words(text)
        length = min(WINDOW, len(own))
        for i in range(len(own) - length + 1 if own else 0):
            known.setdefault(tuple(own[i : i + length]), set()).add(str(item_id))
    out = []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for length in {len(w) for w in known}:
            for i in range(len(own) - length + 1):
                if items_here := known.get(tuple(own[i : i + length])):
                    hit.update(range(i, i + length))
                    found |= items_here
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return out


def made_up_tables():
    """Random words that quote random items in part (made up for the test)."""
    dice = random.Random(4)
    word = lambda: "".join(dice.choice("abcÉéX9") for _ in range(dice.randint(1, 5)))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 3, 12, 13, 14, 30, 60, 60])]
    items[0] = (0, "Solitaire")
    items += [(10, None), (11, ""), (12, items[5][1]), (13, "go " * 20)]
    texts = [(0, None), (1, ""), (2, "say solitaire!"), (3, "go " * 300), (4, "GO, " * 12)]
    for i in range(5, 90):
        _, quoted = items[dice.choice([1, 2, 3, 4, 5, 6, 7])]
        own = quoted.split()
        a = dice.randrange(len(own))
        part = own[a : a + dice.choice([5, 12, 13, 14, 40])]
        fill = [[word() for _ in range(dice.randrange(25))] for _ in range(2)]
        texts.append((i, dice.choice([" ", ", ", "\n"]).join(fill[0] + part + fill[1]).upper().replace("É", "é") if i % 2 else " ".join(fill[0] + part + fill[1])))
    return texts + texts[50:52], items


def found(spark, texts, items):
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    return sorted(
        (r.doc_id, r.n_words, r.n_hit, r["items"])
        for r in find_contamination(frame, spark.createDataFrame(items, "item_id long, text string")).select("row.*", "n_words", "n_hit", "items").collect()
    )


def test_equals_brute_force(spark):
    texts, items = made_up_tables()
    assert found(spark, texts, items) == sorted(expected(texts, items))


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b")]) == []
    assert found(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


def test_runs_no_python(spark):
    frame = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = find_contamination(frame, spark.createDataFrame([(1, "a")], "item_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
