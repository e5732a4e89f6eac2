"""Every legit and feasible ladder of an item with its season, by the plain simulator."""

import numpy as np

from shelfcut.operators.ladders import ladder_dimension_rows
from tests.brute_force import simulate


def as_item(row, elasticity=1.0):
    """Simulator input from a row of valid items."""
    curve = lambda name: {e["k"]: e["v"] for e in row[name]}
    return dict(
        {c: row[c] for c in ("reg_price", "disc", "on_hand", "predicted_sale", "seasonality", "ptd_ratio", "sub", "sal_value", "out_week", "season_cd")},
        initial_pe=row["initial_pe"] * elasticity, clearance=row["clearance_flag_final"], starts=list(row["starts"]),
        depth=list(row["depth_factors"]), holiday=curve("holiday"), breakage=curve("breakage"), lift=curve("lift"),
        share=curve("share"), percent=curve("percent"))


def seasons(row, lo, hi, elasticity=1.0):
    """(ladder, final net, peak net, weekly rows) of every ladder with its first cut from ``lo`` to ``hi``."""
    skipped = row["md0"] + 5 if row["clearance_flag_final"] == 1 and row["md0"] <= 70 else None
    item = as_item(row, elasticity)
    out = []
    for ladder in ladder_dimension_rows():
        if len(ladder) == row["md_count"] and lo <= ladder[0] <= hi and ladder[0] != skipped:
            weeks, final, peak = simulate(item, ladder)
            out.append((ladder, final, peak, weeks))
    return out


def best(found):
    """The one with the highest final net as a 32-bit float, ties to the smallest ladder."""
    return min(found, key=lambda s: (-np.float32(s[1]), s[0]), default=None)
