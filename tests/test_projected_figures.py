"""Stage, slot, rollup and report figures of two made-up items, worked out by hand."""

import glob
from dataclasses import replace

import pytest
from pyspark.sql import Row
from shelfcut.operators import projection, whatif
from tests.rows import history

#: Bits of the slots "Scenario 1[5%]" and "Scenario 3[5%]", and of all 19.
ONE_UP, THREE_UP, EVERY = 1 << 4, 1 << 16, (1 << 19) - 1

LADDERS = {
    # Two cuts; costs 8 a unit, worth 1 after the season.
    "a": dict(key="a", ladder=[30, 50], md_count=2, depth=0, is_optimum=True, scenario1=False, scenario3=False,
              slots=EVERY - ONE_UP - THREE_UP, item_store_grp="North", cost=8.0, sal_value=1.0, disc=0.3),
    # What the same item does if its first cut is 5 points deeper.
    "a+5": dict(key="a", ladder=[35, 50], md_count=2, depth=5, is_optimum=False, scenario1=True, scenario3=True,
                slots=ONE_UP + THREE_UP, item_store_grp="North", cost=8.0, sal_value=1.0, disc=0.3),
    # One cut; costs 4 a unit, worth nothing after the season.
    "b": dict(key="b", ladder=[50], md_count=1, depth=0, is_optimum=True, scenario1=False, scenario3=False,
              slots=EVERY, item_store_grp="South", cost=4.0, sal_value=0.0, disc=0.5),
}
SHARED = dict(legit=True, scenario2=False, item_org="Solano", item_plan_name="PLAN-A", item_season_cd="F", item_h1=1,
              item_h2=10, item_h3=101, item_h4=1, ib=100.0, reg_price=20.0)
WEEKS = [
    # ladder, week, stage, cut, price, units, revenue, cost of sales, margin, markdown dollars, closing, demand, net so far
    ("a", 52, 1, 30, 14.0, 10.0, 140.0, 80.0, 60.0, 60.0, 50.0, 10.0, 140.0),
    ("a", 53, 1, 30, 14.0, 10.0, 140.0, 80.0, 60.0, 60.0, 40.0, 8.0, 280.0),
    ("a", 54, 2, 50, 10.0, 20.0, 200.0, 160.0, 40.0, 200.0, 20.0, 0.0, 500.0),
    ("a+5", 52, 1, 35, 13.0, 12.0, 156.0, 96.0, 60.0, 84.0, 48.0, 12.0, 156.0),
    ("b", 52, 1, 50, 10.0, 5.0, 50.0, 20.0, 30.0, 50.0, 45.0, 5.0, 50.0),
]


@pytest.fixture(scope="module")
def weekly(spark):
    names = ["week", "stage", "cut", "price", "units", "revenue", "cost_of_sales", "margin", "cmd", "closing", "demand", "net"]
    rows = [Row(**LADDERS[of], **SHARED, **dict(zip(names, figures)), margin_rate=figures[7] / figures[5]) for of, *figures in WEEKS]
    return spark.createDataFrame(rows).cache()


@pytest.fixture(scope="module")
def season(weekly):
    return projection.summarise(weekly).cache()


@pytest.fixture(scope="module")
def latest(spark):
    return history(spark, [dict(key="a"), dict(key="b", store_grp="South")]).cache()


def figures(rows, names):
    return [tuple(pytest.approx(r[n]) if isinstance(r[n], float) else r[n] for n in names.split()) for r in rows]


def flagged(spark):
    """One ladder for every pattern of scenario flags, five points above the optimum, and the optimum."""
    patterns = [(f"{n:03b}", n > 3, n % 4 > 1, n % 2 > 0, False, 5) for n in range(8)] + [("best", False, False, False, True, 0)]
    return spark.createDataFrame(patterns, "ladder string, scenario1 boolean, scenario2 boolean, scenario3 boolean, is_optimum boolean, depth int")


def test_flags_decide_which_scenarios_a_ladder_fills(spark):
    filled = sorted((r.scenario, r.ladder) for r in whatif.match_scenarios(flagged(spark)).collect())
    assert filled == [(0, "best"), (1, "100"), (1, "101"), (2, "010"), (2, "011"), (3, "001"), (3, "011"), (3, "101")]


def test_optimum_stands_for_slots_that_nothing_fills(weekly):
    slots = whatif.with_slots(weekly.drop("slots").dropDuplicates(["key", "ladder"])).select("key", "depth", "slots")
    assert {(r.key, r.depth): r.slots for r in slots.collect()} == {("a", 0): EVERY - ONE_UP - THREE_UP, ("a", 5): ONE_UP + THREE_UP, ("b", 0): EVERY}


def test_stages(season):
    names = "stage revenue cmd cost units margin price closing wos"
    first, second = (280.0, 120.0, 160.0, 20.0, 120.0, 14.0, 40.0, 5.0), (200.0, 200.0, 160.0, 20.0, 40.0, 10.0, 20.0, 0.0)
    best = season.where("key = 'a' and is_optimum")
    assert figures(projection.stage_metrics(best, ["key"]).orderBy("stage").collect(), names) == [(1, *first), (2, *second)]
    unused = (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 20.0, 0.0)
    padded = figures(projection.pad_stages(best, ["key"]).orderBy("stage").collect(), names)
    assert padded == [(1, *first), (2, *second), (3, *unused), (4, *unused), (5, *unused)]


def test_season_totals(season):
    rows = season.where("is_optimum").orderBy("key").collect()
    # Unsold units cost money too: 320 + 20 * 8, and 20 + 45 * 4.
    assert figures(rows, "final_net final_oh salvage tot_cost gma_final tot_margin") == [
        (500.0, 20.0, 20.0, 480.0, 20.0, 160.0), (50.0, 45.0, 0.0, 200.0, -150.0, 30.0)]


def test_weeks_of_a_filled_slot(season):
    rows = whatif.explode_weeks(season.where("key = 'a' and is_optimum"), ["key", "ib"]).orderBy("week").collect()
    assert figures(rows, "key ib week stage revenue closing") == [
        ("a", 100.0, 52, 1, 140.0, 50.0), ("a", 100.0, 53, 1, 140.0, 40.0), ("a", 100.0, 54, 2, 200.0, 20.0)]


#: seq, price, percent, units, revenue, sell-through, stock, margin, margin rate, markdown dollars of both optima
STAGES = [
    ("1", 13.2, 34.0, 25.0, 330.0, 0.575, 85.0, 150.0, 150 / 330, 170.0),
    ("2", 10.0, 50.0, 20.0, 200.0, 0.675, 65.0, 40.0, 0.2, 200.0),
    *[(seq, None, None, 0.0, 0.0, 0.675, 65.0, 0.0, 0.0, 0.0) for seq in "345"],
    ("overall", 530 / 45, 100 * (1 - 530 / 45 / 20), 45.0, 550.0, 0.675, 65.0, -130.0, -130 / 550, 370.0),
]


def stand_in(spark, fields):
    """Report rows of an absent chain and of one that is there (made up)."""
    text = {"a": None} | {n: "ALL" for n, t in fields[1:] if t.simpleString() == "string"}
    schema = ", ".join(f"{'a' if n == 'org' else n} {t.simpleString()}" for n, t in fields)
    rows = [tuple(org if n == "org" else text.get(n, 0 if t.simpleString() == "bigint" else 0.0) for n, t in fields) for org in ("KITEWAY", "SOLANO")]
    return spark.createDataFrame(rows, schema)
