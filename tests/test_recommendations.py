"""The lasting record of recommended ladders, over made-up snapshots."""

import glob
import os
import tempfile
from datetime import date, datetime
from functools import partial

from shelfcut.operators import ladders, recommendations, snapshot, studies
from shelfcut.plans import common
from tests.rows import history


def snap(key, day, landed=None, **more):
    return dict(key=key, run_date=date(2016, 5, day), loaded_at=datetime(2016, 5, landed or day, 6), **more)


def test_periods_by_hand(spark):
    rows = [("a", 1, [20], 5.0), ("a", 8, [20], 6.0), ("a", 22, [20], 7.0), ("a", 29, [30], 8.0),  # a week is missing
            ("b", 1, [20], 1.0), ("b", 8, None, None), ("b", 15, [20], 2.0), ("c", 1, None, None)]
    weekly = spark.createDataFrame([(k, date(2016, 5, d), ladder, net) for k, d, ladder, net in rows], recommendations.WEEKLY_SCHEMA)
    found = sorted((r.key, r.valid_from.day, r.valid_to and r.valid_to.day, *r[3:]) for r in recommendations.periods(weekly).collect())
    assert found == [("a", 1, 29, [20], 3, 5.0, 7.0), ("a", 29, None, [30], 1, 8.0, 8.0), ("b", 1, 8, [20], 1, 1.0, 1.0), ("b", 15, None, [20], 1, 2.0, 2.0)]


def test_merges_in_any_order_give_the_same(spark):
    rules = spark.createDataFrame([("SOLANO", "comp1")], "org string, rule_set string")
    save = partial(common.saved, spark, name="test_recommendations")
    rows = [snap("a", 1), snap("a", 8, on_hand=900.0, initial_pe=-3.0), snap("a", 15), snap("b", 1), snap("b", 8, md_count=7),
            snap("b", 15, disc=0.6), snap("c", 8), snap("c", 8)]
    late = [snap("a", 8, 20), snap("b", 8, 20)]  # corrects what the second week had recommended
    merge = lambda path, part: recommendations.merge_snapshots(spark, path, history(spark, part), rules, save)
    read = lambda path: sorted(map(str, recommendations.read_periods(spark, path).collect()))

    grown, whole = (os.path.join(tempfile.mkdtemp(prefix="record-"), "ladders") for _ in range(2))
    assert merge(grown, rows) == ["2016-05-01", "2016-05-08", "2016-05-15"]
    before, files = read(grown), {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{grown}/merge=*/*.parquet")}
    assert merge(grown, rows[::-1]) == []
    assert merge(grown, rows + late) == ["2016-05-08"]
    assert {f for f in files if "05-08" not in f} <= set(glob.glob(f"{grown}/merge=*/*.parquet"))
    merge(whole, late + rows[::-1])
    assert read(grown) == read(whole) != before

    newest = snapshot.latest_snapshot(history(spark, rows + late))
    items = save(studies.study_inputs(ladders.guideline_bounds(snapshot.valid_items(newest), rules)))
    now = recommendations.read_periods(spark, whole).where("valid_to is null").select("key", "ladder", "last_net")
    assert sorted(map(tuple, now.collect())) == sorted(map(tuple, studies.optimal_ladders(items).collect()))
