"""A plain one-candidate-at-a-time season simulator, written straight from the
model's rules with dictionaries and a Python loop.  Tests compare the
vectorised kernel against it."""

import math

BASICS = {"C", "T", "1", "6", "9"}


def r1_tenths(x):
    a100 = round(x * 100, 6)
    a10 = round(x * 10, 6)
    return math.ceil(a10) if a100 % 10 > 5 else math.floor(a10)


def wrap(w):
    return w - 52 if w > 52 else w


def simulate(item, ladder, charge_every_change=False):
    """Weekly rows and (final net, peak net) of one item under one ladder."""
    starts = item["starts"]
    out = item["out_week"]
    H, B, E, A, X = (item.get(n, {}) for n in ("holiday", "breakage", "lift", "share", "percent"))
    D = {15 + 5 * i: f for i, f in enumerate(item.get("depth", []))}
    demand = item["predicted_sale"]
    open_ = item["on_hand"] - item["predicted_sale"]
    prev_open = item["on_hand"]
    prev_d = item["disc"]
    prev_cents = int(round(float("%.2f" % item["disc"]) * 100))
    fee = item["sub"]
    fade = 1.0
    tot, ticks, peak = 0.0, 0.0, 0.0
    rows = []
    for w in range(starts[0], out + 1):
        stage = max(i for i, s in enumerate(starts) if s <= w)
        cut = ladder[stage]
        d = cut / 100.0
        start = w in starts
        if start:
            lift = ((1 - d) / (1 - prev_d)) ** (item["initial_pe"] * D.get(cut, 1.0))
            sign = 1.10
            fade = (((0.45 * lift) + 0.55) / lift) ** 0.3333
            eff = 1.0
        else:
            lift, sign = 1.0, 1.0
            eff = fade if 1 <= w - starts[stage] <= 3 else 1.0
        eff = min(eff, 1.0)
        c, p = wrap(w), wrap(w - 1)
        hp = H.get(p, 1.0)
        hp = 1.0 if hp == 0 else hp
        brk = min(1 - B.get(r1_tenths(prev_open), 1.0) + B.get(r1_tenths(open_), 1.0), 1.0)
        if item["season_cd"] in BASICS:
            demand = demand * brk * lift * sign * (H.get(c, 1.0) / hp) * (E.get(c, 1.0) / E.get(p, 1.0))
        else:
            demand = (demand * brk * lift * eff * sign * item["seasonality"] * (H.get(c, 1.0) / hp)
                      * (E.get(c, 1.0) / E.get(p, 1.0)))
        same = cut == prev_cents
        if charge_every_change:
            f = item["sub"] if start and not (same and (w != starts[0] or item["clearance"] == 1)) else 0.0
        else:
            if not start:
                fee = 0.0
            if same and (w != starts[0] or item["clearance"] == 1):
                fee = 0.0
            f = fee
        ticks += f * open_
        units = open_ if demand > open_ else demand
        close = open_ - units
        revenue = (1 - d) * item["reg_price"] * units * item["ptd_ratio"] * (
            (1 - X.get(c, 0.0) * 0.01) * A.get(c, 0.0) + (1 - A.get(c, 0.0)))
        cmd = (-item["reg_price"] * d * open_ if (w == starts[0] and item["clearance"] == 0)
               else item["reg_price"] * (prev_d - d) * open_)
        tot += revenue
        net = tot + item["sal_value"] * close - ticks
        peak = max(peak, net)
        rows.append(dict(week=w, stage=stage + 1, units=units, opening=open_, closing=close, revenue=revenue,
                         cmd=cmd, ticket=f * open_, net=net, demand=demand))
        prev_open, open_, prev_d, prev_cents = open_, close, d, cut
    return rows, rows[-1]["net"], peak
