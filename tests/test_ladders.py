from collections import Counter

from shelfcut.operators import ladders, snapshot
from tests.rows import history


def test_dimension_sizes():
    rows = ladders.ladder_dimension_rows()
    assert Counter(len(r) for r in rows) == {1: 17, 2: 89, 3: 457, 4: 2182, 5: 9468}


def test_counts_for_bounds_20_to_40(spark):
    items = spark.createDataFrame(
        [(f"k{n}", n, 20, 40, 20, 0) for n in range(1, 6)],
        "key string, md_count int, lo int, hi int, md0 int, clearance_flag_final int",
    )
    got = {r.md_count: (r.ladders, r.legit_ladders) for r in
           ladders.ladder_counts(items, ladders.ladder_dimension_counts(spark)).collect()}
    assert got == {1: (10, 5), 2: (66, 35), 3: (389, 212), 4: (2007, 1092), 5: (9070, 4825)}


def test_enumeration_matches_counts(spark):
    items = spark.createDataFrame([("k", 3, 35, 55, 30, 1)],
                                  "key string, md_count int, lo int, hi int, md0 int, clearance_flag_final int")
    lad = ladders.enumerate_ladders(items, ladders.ladder_dimension(spark)).collect()
    cnt = ladders.ladder_counts(items, ladders.ladder_dimension_counts(spark)).first()
    assert len(lad) == cnt.ladders
    assert sum(r.legit for r in lad) == cnt.legit_ladders
    assert not any(r.ladder[0] == 35 for r in lad)


def test_guideline_bounds_examples(spark):
    # Made-up chains and rules.
    rules = spark.createDataFrame([("C1", "comp1", ""), ("C2", "comp2", "")], "org string, rule_set string, note string")
    rows = [
        dict(key="default", org="OTHER", disc=0.32, egp_flag=0, clearance_flag_final=0),
        dict(key="comp1_egp", org="c1", disc=0.0, egp_flag=1, clearance_flag_final=0),
        dict(key="comp1_clear", org="C1", disc=0.30, egp_flag=0, clearance_flag_final=1),
        dict(key="comp2_plain", org="C2", disc=0.45, egp_flag=0, clearance_flag_final=0),
        dict(key="comp2_egp", org="C2", disc=0.10, egp_flag=1, clearance_flag_final=0),
    ]
    items = snapshot.valid_items(history(spark, rows))
    got = {r.key: (r.rule_set, r.md0, r.lo, r.hi) for r in ladders.guideline_bounds(items, rules).collect()}
    assert got["default"] == ("default", 35, 35, 55)
    assert got["comp1_egp"] == ("comp1", 0, 10, 25)
    assert got["comp1_clear"] == ("comp1", 30, 30, 40)
    assert got["comp2_plain"] == ("comp2", 45, 30, 55)
    assert got["comp2_egp"] == ("comp2", 10, 15, 40)
