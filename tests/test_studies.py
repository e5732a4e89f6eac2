"""Planning studies against the plain simulator, over made-up items."""

from collections import defaultdict
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from shelfcut.config import ModelConfig
from shelfcut.operators import ladders, scoring, snapshot, studies, uniform
from shelfcut.operators.forecasts import forecast_accuracy
from shelfcut.plans import common
from tests.rows import history
from tests.seasons import best, seasons

#: Small chunks, so that items are scored in several.
SMALL = ModelConfig(candidates_per_chunk=40)


def made_up_items():
    """Stores of a few items under all three guidelines, with one to three cuts."""
    rows = []
    calendars = {1: "M1_w30Mx_w33", 2: "M1_w30M2_w32Mx_w34", 3: "M1_w50M2_w52M3_w54Mx_w56"}
    for n in range(48):
        md_count = n % 3 + 1
        rows.append(dict(
            key=f"1-{10 + n % 2}-101-1-{n % 2}-{n}", h2=10 + n % 2, h5=n % 2, store=n, org=["SOLANO", "kiteway", "MERIDIAN", None][n // 12],
            plan_name=None if n % 2 else "PLAN, A", disc=[0.0, 0.2, 0.35, 0.555][n % 4], on_hand=[50.0, 8.0, 400.0][n % 3 - n % 2],
            predicted_sale=5.0 + n % 5, initial_pe=-1.0 - n % 7 / 4, sub=0.1 * (n % 3), clearance_flag_final=int(n % 5 == 0), egp_flag=n % 2,
            md_count=md_count, md_week=calendars[md_count], season_cd="C" if n % 6 == 5 else "F"))
    return rows


@pytest.fixture(scope="module")
def bounded(spark):
    rules = spark.createDataFrame([("SOLANO", "comp1"), ("KITEWAY", "comp2")], "org string, rule_set string")
    frame = common.saved(spark, ladders.guideline_bounds(snapshot.valid_items(history(spark, made_up_items())), rules), "test_items")
    assert frame.count() == 48
    return frame


@pytest.fixture(scope="module")
def items(spark, bounded):
    return common.saved(spark, studies.study_inputs(bounded), "test_study_items")


def close(a, b):
    return a == pytest.approx(b, rel=1e-9, abs=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


def test_optimal_and_sellout_ladders(bounded, items):
    optimal = {r.key: r for r in studies.optimal_ladders(items, SMALL).collect()}
    clearing = {r.key: r for r in studies.sellout_ladder(items, SMALL).collect()}
    assert len(optimal) == len(clearing) == 48
    for row in bounded.collect():
        found = seasons(row, row.lo, row.hi)
        top, sold_out = best(found), best([s for s in found if s[3][-1]["closing"] < 1e-6])
        assert tuple(optimal[row.key].ladder) == top[0] and close(optimal[row.key].net_rev, top[1])
        got = clearing[row.key]
        assert (got.ladder and tuple(got.ladder)) == (sold_out and sold_out[0])
        assert close(got.net_rev, sold_out and sold_out[1]) and close(got.optimal_net, top[1]) and close(got.optimal_left, top[3][-1]["closing"])
    assert {r.ladder is None for r in clearing.values()} == {True, False}


def test_elasticity_stress(bounded, items):
    want = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for row in bounded.collect():
        optimum = best(seasons(row, row.lo, row.hi))[0]
        for factor in (0.8, 1.2):
            found = seasons(row, row.lo, row.hi, factor)
            top, kept = best(found), next(s for s in found if s[0] == optimum)
            total = want[row.org and row.org.upper(), row.h2, factor]
            for i, x in enumerate((1, top[0] != optimum, kept[1], top[1])):
                total[i] += x
    got = {tuple(r[:3]): list(r[3:]) for r in studies.elasticity_stress(items, cfg=SMALL).collect()}
    assert got.keys() == want.keys() and all(close(x, y) for k in got for x, y in zip(got[k], want[k]))
    assert sum(x[1] for x in got.values()) > 0


def test_guideline_comparison(bounded, items):
    want = defaultdict(lambda: [0, 0, 0.0])
    compared = bounded.select("*", *[b.alias(f"{end}_{r}") for r in ladders.RULE_SETS for end, b in zip(("lo", "hi"), ladders.rule_bounds(F.lit(r)))])
    for row in compared.collect():
        optimum = best(seasons(row, row.lo, row.hi))[0]
        for rule in ladders.RULE_SETS:
            top = best(seasons(row, row[f"lo_{rule}"], row[f"hi_{rule}"]))
            total = want[row.org and row.org.upper(), row.h2, rule, row.rule_set == rule]
            for i, x in enumerate((1, top[0] != optimum, top[1])):
                total[i] += x
    got = {tuple(r[:4]): list(r[4:]) for r in studies.guideline_comparison(items, SMALL).collect()}
    assert got.keys() == want.keys() and all(close(x, y) for k in got for x, y in zip(got[k], want[k]))


def test_single_cut_alternatives(bounded, items):
    want = {}
    for row in bounded.where("md_count = 1").collect():
        optimum = best(seasons(row, row.lo, row.hi))[0][0]
        for (cut,), final, peak, weeks in seasons(row, max(row.lo - 15, 10), min(row.hi + 15, 90)):
            if abs(cut - optimum) <= 15:
                total = lambda c: sum(w[c] for w in weeks)
                want[row.key, cut - optimum] = (cut, row.lo <= cut <= row.hi, total("units"), total("revenue"), weeks[-1]["closing"], final, peak)
    got = {tuple(r[:2]): r[2:] for r in studies.single_cut_whatif(items, SMALL).collect()}
    assert got.keys() == want.keys() and all(close(x, y) for k in got for x, y in zip(got[k], want[k]))


def test_price_changes(bounded, items):
    def cents(x):
        return int(round(x * 100, 4) + 0.5) / 100

    want = {}
    for row in bounded.collect():
        ladder, _, _, weeks = best(seasons(row, row.lo, row.hi))
        before = cents(row.reg_price * (1 - row.disc))
        for i, cut in enumerate(ladder):
            price, week = cents(row.reg_price * (1 - cut / 100)), row.starts[i]
            if price != before:
                label = 201600 + week if week <= 52 else 201700 + week - 52
                want[row.key, i + 1] = (row.org and row.org.upper(), row.store, row.plan_name and "PLAN- A", label, cut, before, price, weeks[week - row.starts[0]]["opening"])
            before = price
    got = {tuple(r[:2]): r[2:] for r in studies.price_changes(items, SMALL).collect()}
    assert got.keys() == want.keys() and all(close(x, y) for k in got for x, y in zip(got[k], want[k]))


@pytest.mark.parametrize("stores_per_task", [512, 1])
def test_uniform_ladders(spark, monkeypatch, bounded, items, stores_per_task):
    monkeypatch.setattr(uniform, "STORES_PER_TASK", stores_per_task)
    groups = defaultdict(list)
    for row in bounded.collect():
        groups[row.org and row.org.upper(), row.h5, row.plan_name, row.md_count].append(seasons(row, row.lo, row.hi))
    want = {}
    for group, stores in groups.items():
        shared = set.intersection(*[{s[0] for s in found} for found in stores])
        totals = [(ladder, sum(s[1] for found in stores for s in found if s[0] == ladder)) for ladder in shared]
        top = best(totals)
        want[group] = (len(stores), top and list(top[0]), top and top[1], sum(best(found)[1] for found in stores))
    got = {tuple(r[:4]): r[4:] for r in uniform.uniform_ladders(items, partial(common.saved, spark, name="test_totals"), SMALL).collect()}
    assert got.keys() == want.keys() and all(close(x, y) for k in got for x, y in zip(got[k], want[k]))
    assert {r[0] for r in got.values()} == {2}


def test_no_chunk_exceeds_the_limit(bounded):
    batches = scoring.kernel_inputs(bounded).toArrow().to_batches()
    chunks = list(scoring.candidates(batches, ModelConfig(candidates_per_chunk=900)))
    assert len(chunks) > 3 and max(len(c.rows) for c in chunks) <= 900
    assert sum(len(c.items) for c in chunks) == 48


def test_forecast_accuracy(spark):
    def week(key, day, stock, said, hour=6, **more):
        return dict(key=key, run_date=date(2016, 5, day), loaded_at=datetime(2016, 5, 30, hour), on_hand=stock, predicted_sale=said, **more)

    rows = [
        week("a", 1, 50.0, 5.0), week("a", 8, 44.0, 5.0), week("a", 15, 60.0, 1.0), week("a", 29, 10.0, 1.0),  # restocked, then a gap
        week("a", 8, 99.0, 9.0, hour=5), week("b", 1, 20.0, None), week("b", 8, 10.0, 4.0), week("b", 11, 9.0, 4.0), week("b", 15, None, 4.0),
        week("c", 1, 5.0, 2.0, h2=11), week("c", 8, 5.0, 2.0, h2=12), week("d", 1, 1.0, 0.0, h2=13), week("d", 8, 2.0, 0.0, h2=13),
    ]
    got = {tuple(r[:2]): tuple(r[2:]) for r in forecast_accuracy(history(spark, rows)).collect()}
    assert got == {
        ("SOLANO", 10): (1, 1, 5.0, 6.0, 1.0, 5 / 6, 1 / 6),
        ("SOLANO", 11): (1, 0, 2.0, 0.0, 2.0, None, None),
        ("SOLANO", 13): (0, 1, 0.0, 0.0, 0.0, None, None),
    }
