import itertools

import numpy as np
import pytest

from shelfcut.config import ModelConfig
from shelfcut.operators import recurrence as R
from tests.brute_force import simulate
from tests.kernel_inputs import batch_of


def worked_item(**over):
    item = dict(key="k1", reg_price=100.0, disc=0.0, cost=30.0, on_hand=110.0, predicted_sale=10.0,
                initial_pe=-1.0, seasonality=1.0, ptd_ratio=1.0, sub=0.5, sal_value=5.0, clearance=0,
                season_cd="C", starts=[10, 12], out_week=13)
    item.update(over)
    return item


def fold_one(item, ladder, cfg=ModelConfig(), detail=True):
    block = R.item_block(batch_of([item]))
    cuts = np.array([list(ladder) + [0] * (5 - len(ladder))])
    return R.fold(block, np.array([0]), cuts, cfg, detail=detail)


def test_worked_example_weeks():
    res = fold_one(worked_item(), (20, 50))
    w = res.weekly
    assert np.allclose(w["units"][0], [13.75, 13.75, 24.2, 24.2])
    assert np.allclose(w["closing"][0], [86.25, 72.5, 48.3, 24.1])
    assert np.allclose(w["revenue"][0], [1100, 1100, 1210, 1210])
    assert np.allclose(w["cmd"][0], [-2000, 0, -2175, 0])
    assert np.allclose(w["ticket"][0], [50, 0, 0, 0])
    assert np.allclose(w["net"][0], [1481.25, 2512.5, 3601.5, 4690.5])
    assert res.final_net[0] == pytest.approx(4690.5)


def test_worked_example_options():
    every = fold_one(worked_item(), (20, 50), ModelConfig(charge_every_change=True))
    assert every.final_net[0] == pytest.approx(4654.25)
    salvage = fold_one(worked_item(sal_value=60.0), (20, 50))
    assert salvage.peak_net[0] == pytest.approx(6500)
    assert salvage.final_net[0] == pytest.approx(6016)
    faded = fold_one(worked_item(season_cd="F"), (20, 50))
    assert faded.weekly["units"][0][1] == pytest.approx(13.75 * 0.89 ** 0.3333)


# Made-up items covering the odd paths: wrap past week 52, consecutive starts,
# clearance, zero holiday factor, promotion weeks, breakage keys hit as stock
# runs out, a price below the current discount, and stock below predicted sales.
ODD_ITEMS = [
    dict(key="a", reg_price=20.0, disc=0.3, cost=8.0, on_hand=40.0, predicted_sale=6.0, initial_pe=-2.1,
         seasonality=0.97, ptd_ratio=0.95, sub=0.1, sal_value=1.0, clearance=0, season_cd="F",
         starts=[50, 52, 53], out_week=56, holiday={51: 1.4, 52: 0.0, 1: 1.2, 3: 0.8},
         lift={2: 1.3, 3: 1.1}, share={2: 0.4}, percent={2: 20.0},
         breakage={0: 0.4, 5: 0.55, 10: 0.6, 20: 0.75, 30: 0.9}, depth=[1.0, 0.98, 0.95, 0.9] + [0.85] * 12),
    dict(key="b", reg_price=9.99, disc=0.15, cost=4.0, on_hand=8.0, predicted_sale=3.0, initial_pe=-1.4,
         seasonality=1.05, ptd_ratio=1.0, sub=0.05, sal_value=0.5, clearance=1, season_cd="C",
         starts=[30, 31], out_week=36, breakage={0: 0.5, 10: 0.7, 20: 0.85, 30: 0.95}),
    dict(key="c", reg_price=55.0, disc=0.0, cost=22.0, on_hand=5.0, predicted_sale=9.0, initial_pe=-1.0,
         seasonality=1.0, ptd_ratio=0.9, sub=0.2, sal_value=3.0, clearance=0, season_cd="9",
         starts=[20], out_week=24),
    dict(key="d", reg_price=30.0, disc=0.55, cost=12.0, on_hand=200.0, predicted_sale=12.0, initial_pe=-3.0,
         seasonality=0.9, ptd_ratio=0.92, sub=0.08, sal_value=2.0, clearance=0, season_cd="S",
         starts=[10, 14, 17, 19, 20], out_week=22, holiday={12: 1.5, 13: 0.7}, depth=[1.0] * 16),
]

LADDERS = {
    "a": [(20, 30, 50), (35, 35, 35), (10, 40, 70), (40, 65, 90)],
    "b": [(15, 15), (20, 50), (40, 45)],
    "c": [(10,), (45,), (90,)],
    "d": [(55, 55, 60, 70, 90), (60, 60, 60, 60, 60), (30, 45, 70, 80, 90)],
}


@pytest.mark.parametrize("charge", [False, True])
def test_kernel_matches_brute_force(charge):
    cfg = ModelConfig(charge_every_change=charge)
    items = ODD_ITEMS
    block = R.item_block(batch_of(items))
    pairs = [(i, lad) for i, it in enumerate(items) for lad in LADDERS[it["key"]]]
    item_idx = np.array([i for i, _ in pairs])
    cuts = np.array([list(lad) + [0] * (5 - len(lad)) for _, lad in pairs])
    order = np.argsort(-block.horizon[item_idx], kind="stable")
    res = R.fold(block, item_idx[order], cuts[order], cfg, detail=True)
    for pos, src in enumerate(order):
        i, lad = pairs[src]
        rows, final, peak = simulate(items[i], lad, charge_every_change=charge)
        assert res.final_net[pos] == pytest.approx(final, rel=1e-9, abs=1e-9)
        assert res.peak_net[pos] == pytest.approx(peak, rel=1e-9, abs=1e-9)
        n = len(rows)
        for k in ("units", "closing", "revenue", "cmd", "ticket", "net", "demand"):
            assert np.allclose(res.weekly[k][pos, :n], [r[k] for r in rows], rtol=1e-9, atol=1e-9), k


def test_candidate_rows_follow_ladder_rules():
    from shelfcut.operators.ladders import cut_cap

    item = dict(ODD_ITEMS[0])
    block = R.item_block(batch_of([item]))
    idx, rows = R.candidate_rows(block, np.array([20]), np.array([40]), np.array([25]))
    cuts = R.DIM_CUTS[rows]
    firsts = set(cuts[:, 0])
    assert firsts == {20, 30, 35, 40}
    for lad in cuts:
        lad = [c for c in lad if c]
        assert len(lad) == 3
        for a, b in itertools.pairwise(lad):
            assert a <= b <= cut_cap(a)


def test_chunks_never_split_an_item():
    counts = np.array([5, 1, 7, 2, 2])
    chunks = list(R.item_chunks(counts, 6))
    assert chunks[0] == (0, 2)
    assert all(s < e for s, e in chunks)
    assert chunks[-1][1] == len(counts)


def test_ladders_with_the_same_first_cuts_share_their_season():
    from shelfcut.operators.ladders import ladder_dimension_rows

    lads = [lad for lad in ladder_dimension_rows() if len(lad) == 3 and 20 <= lad[0] <= 40]
    cuts = np.array([[*lad, 0, 0] for lad in lads])
    shared = R._new_from(np.zeros(len(lads), dtype=np.int64), cuts)
    assert (shared <= 0).sum() == 5 and (shared <= 1).sum() == len({lad[:2] for lad in lads}) and (shared <= 2).all()


@pytest.mark.parametrize("detail", [False, True])
def test_items_with_short_and_long_seasons_mix(detail):
    block = R.item_block(batch_of(ODD_ITEMS))
    pairs = [(i, lad) for i in (2, 0, 3, 1) for lad in LADDERS[ODD_ITEMS[i]["key"]]]
    cuts = np.array([list(lad) + [0] * (5 - len(lad)) for _, lad in pairs])
    res = R.fold(block, np.array([i for i, _ in pairs]), cuts, detail=detail)
    expected = [simulate(ODD_ITEMS[i], lad)[1:] for i, lad in pairs]
    np.testing.assert_allclose(np.array([res.final_net, res.peak_net]).T, expected, rtol=1e-9)


def test_sharing_changes_no_figure(spark, small):
    from shelfcut.operators import scoring
    from shelfcut.plans import common

    inputs = scoring.kernel_inputs(common.bounded_items(spark, small), with_cost=True).toArrow().combine_chunks()
    for chunk in scoring.candidates(inputs.to_batches()):
        some = chunk.only(np.arange(min(len(chunk.item), 20_000)))
        shared, apart = some.season(), some.season(detail=True)
        for name in ("final_net", "peak_net", "final_stock", "units", "revenue"):
            np.testing.assert_allclose(getattr(shared, name), getattr(apart, name), rtol=1e-12)
