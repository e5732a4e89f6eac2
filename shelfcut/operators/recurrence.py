"""Vectorised weekly sales recurrence, run inside Spark tasks.

Demand depends on the stock left (low-stock breakage), so the season must be
folded week by week; it cannot be a running product in a window.  This module
folds many (item, ladder) candidates at once with NumPy: one Python loop over
weeks, every arithmetic step a vector operation across all candidates of an
Arrow batch.  Spark partitions the items, ships them here through
``mapInArrow``, and receives one row per candidate (scores) or per candidate
and week (projections).

Per week ``w`` from the first stage start to the out week (inclusive):

* the cut ``d`` is that of the latest stage started by ``w``;
* in a start week demand is lifted by ``((1-d)/(1-prev_d))^(pe * D[cut])`` and
  by the sign factor; the lift then fades over the next three weeks;
* breakage ``min(1, 1 - B[r1(prev_open)] + B[r1(open)])`` damps demand as
  stock runs low; holiday and promotion ratios scale it by calendar week;
* the re-ticketing fee stops for good after a week without a stage start, and
  when the price does not change;
* units are ``min(demand, open)``; revenue, salvage and fees give the net.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.operators.ladders import HIGHEST_CUT, STEP, ladder_dimension_rows

MAX_STAGES = 5
# Widest breakage curve (in tenths of a unit) kept as a dense per-item table.
DENSE_BREAKAGE_WIDTH = 4096
_NO_WEEK = 1 << 30
_KEY_SPAN = np.int64(1) << np.int64(40)
_KEY_OFFSET = np.int64(1) << np.int64(39)


def _list_to_matrix(arr: pa.Array, width: int, fill, dtype) -> np.ndarray:
    """Pad a list column into a (rows, width) matrix."""
    arr = arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr
    n = len(arr)
    out = np.full((n, max(width, 1)), fill, dtype=dtype)
    if n == 0:
        return out
    offsets = arr.offsets.to_numpy(zero_copy_only=False)
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    lengths = np.diff(offsets)
    rows = np.repeat(np.arange(n), lengths)
    cols = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    keep = cols < width
    out[rows[keep], cols[keep]] = values[keep]
    return out


def _col(batch: pa.RecordBatch, name: str, dtype=np.float64, fill=np.nan) -> np.ndarray:
    a = batch.column(batch.schema.get_field_index(name))
    if a.null_count:
        a = a.fill_null(pa.scalar(bool(fill) if pa.types.is_boolean(a.type) else fill, type=a.type))
    return a.to_numpy(zero_copy_only=False).astype(dtype)


def cents_of(values: np.ndarray) -> np.ndarray:
    """Discount in whole points as printed with two decimals ('%.2f')."""
    return np.array([int(round(float("%.2f" % v) * 100)) for v in values], dtype=np.int64)


def snapped_tenths(x: np.ndarray) -> np.ndarray:
    """Stock rounded to a tenth (ties down), returned in tenths as whole floats.

    Stock counts to a hundred-millionth, so that noise in a computed figure doesn't move it over a boundary.
    """
    t = x * 100.0
    t *= 1e6
    np.rint(t, out=t)
    t -= 5e6
    t /= 1e7
    return np.ceil(t, out=t)


@dataclass
class ItemBlock:
    """Per-item inputs of one Arrow batch, as NumPy arrays."""

    n: int
    md_count: np.ndarray
    reg_price: np.ndarray
    disc: np.ndarray
    on_hand: np.ndarray
    predicted: np.ndarray
    pe: np.ndarray
    seasonality: np.ndarray
    ptd: np.ndarray
    fee: np.ndarray
    salvage: np.ndarray
    cost: np.ndarray
    clearance: np.ndarray
    basic: np.ndarray
    starts: np.ndarray  # (n, 5), unused = huge
    horizon: np.ndarray  # weeks from first start to out week inclusive
    weeks: np.ndarray  # (n, T)
    stage: np.ndarray  # (n, T) 0-based stage in force
    is_start: np.ndarray  # (n, T)
    fade: np.ndarray  # (n, T) the weeks after the latest start in which its lift fades
    hr: np.ndarray  # (n, T) holiday ratio
    lr: np.ndarray  # (n, T) promotion lift ratio
    pp: np.ndarray  # (n, T) promotion price factor
    depth: np.ndarray  # (n, 19) elasticity multiplier by cut // 5
    brk_keys: np.ndarray  # sorted composite keys item * span + tenths
    brk_vals: np.ndarray
    disc_cents: np.ndarray
    brk_low: np.ndarray | None = None  # dense table: the key before the lowest of each item
    brk_table: np.ndarray | None = None  # (n, width) values from there on, 1 where the curve has no key


def item_block(batch: pa.RecordBatch, cfg: ModelConfig = DEFAULT_CONFIG) -> ItemBlock:
    n = batch.num_rows
    md_count = _col(batch, "md_count", np.int64, 0)
    starts = _list_to_matrix(batch.column(batch.schema.get_field_index("starts")), MAX_STAGES, _NO_WEEK, np.int64)
    out_week = _col(batch, "out_week", np.int64, 0)
    first = starts[:, 0]
    horizon = np.maximum(out_week - first + 1, 0)
    t_max = int(horizon.max()) if n else 0
    weeks = first[:, None] + np.arange(max(t_max, 1))[None, :]
    started = starts[:, None, :] <= weeks[:, :, None]
    stage = np.maximum(started.sum(axis=2) - 1, 0)
    is_start = (starts[:, None, :] == weeks[:, :, None]).any(axis=2)
    latest = np.take_along_axis(starts, stage, axis=1)
    since = weeks - latest
    fade = (since >= 1) & (since <= cfg.fade_weeks)
    hr = _list_to_matrix(batch.column(batch.schema.get_field_index("hr")), t_max, 1.0, np.float64)
    lr = _list_to_matrix(batch.column(batch.schema.get_field_index("lr")), t_max, 1.0, np.float64)
    pp = _list_to_matrix(batch.column(batch.schema.get_field_index("pp")), t_max, 1.0, np.float64)
    factors = _list_to_matrix(batch.column(batch.schema.get_field_index("depth_factors")), 16, 1.0, np.float64)
    depth = np.ones((n, HIGHEST_CUT // STEP + 1), dtype=np.float64)
    depth[:, 3:] = factors
    brk = batch.column(batch.schema.get_field_index("breakage"))
    brk = brk.combine_chunks() if isinstance(brk, pa.ChunkedArray) else brk
    offsets = brk.offsets.to_numpy(zero_copy_only=False)
    flat = brk.flatten()
    keys = flat.field("k").to_numpy(zero_copy_only=False).astype(np.int64)
    vals = flat.field("v").to_numpy(zero_copy_only=False).astype(np.float64)
    owner = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    comp = owner * _KEY_SPAN + (keys + _KEY_OFFSET)
    order = np.argsort(comp, kind="stable")
    disc = _col(batch, "disc")
    brk_low = brk_table = None
    if len(keys):
        low = np.full(n, np.iinfo(np.int64).max)
        high = np.full(n, np.iinfo(np.int64).min)
        np.minimum.at(low, owner, keys)
        np.maximum.at(high, owner, keys)
        width = int((high - np.where(low > high, high, low)).max()) + 1
        if width <= DENSE_BREAKAGE_WIDTH:
            brk_low = np.where(low > high, 0, low) - 1
            brk_table = np.ones((n, width + 2))
            brk_table[owner, keys - brk_low[owner]] = vals
    return ItemBlock(
        n=n,
        md_count=md_count,
        reg_price=_col(batch, "reg_price"),
        disc=disc,
        on_hand=_col(batch, "on_hand"),
        predicted=_col(batch, "predicted_sale"),
        pe=_col(batch, "initial_pe"),
        seasonality=_col(batch, "seasonality"),
        ptd=_col(batch, "ptd_ratio"),
        fee=_col(batch, "sub"),
        salvage=_col(batch, "sal_value"),
        cost=_col(batch, "cost") if "cost" in batch.schema.names else np.zeros(n),
        clearance=_col(batch, "clearance_flag_final", np.int64, -1),
        basic=_col(batch, "is_basic", np.int64, 0).astype(bool),
        starts=starts,
        horizon=horizon,
        weeks=weeks,
        stage=stage,
        is_start=is_start,
        fade=fade,
        hr=hr,
        lr=lr,
        pp=pp,
        depth=depth,
        brk_keys=comp[order],
        brk_vals=vals[order],
        disc_cents=cents_of(disc),
        brk_low=brk_low,
        brk_table=brk_table,
    )


def _breakage(block: ItemBlock, item: np.ndarray, stock: np.ndarray) -> np.ndarray:
    """B[stock in tenths] per candidate, 1 where the item's curve has no such key."""
    tenths = snapped_tenths(stock)
    if len(block.brk_keys) == 0:
        return np.ones(len(item))
    if block.brk_table is not None:
        # The first and last column stand for all keys beyond the curve.
        width = block.brk_table.shape[1]
        tenths -= block.brk_low[item]
        np.fmin(np.fmax(tenths, 0, out=tenths), width - 1, out=tenths)
        return block.brk_table.ravel().take(item * width + tenths.astype(np.int64))
    q = item * _KEY_SPAN + (np.clip(np.nan_to_num(tenths), -1e11, 1e11).astype(np.int64) + _KEY_OFFSET)
    pos = np.minimum(np.searchsorted(block.brk_keys, q), len(block.brk_keys) - 1)
    return np.where(block.brk_keys[pos] == q, block.brk_vals[pos], 1.0)


@dataclass
class Folded:
    final_net: np.ndarray
    peak_net: np.ndarray
    final_stock: np.ndarray
    units: np.ndarray
    revenue: np.ndarray
    weekly: dict | None


def _new_from(item: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Number of leading cuts that each candidate shares with the one before it, of the same item."""
    same = np.zeros((len(item), cuts.shape[1] + 1), dtype=bool)
    same[1:, :-1] = (cuts[1:] == cuts[:-1]) & (item[1:] == item[:-1])[:, None]
    return np.argmin(same, axis=1).astype(np.int8)


def fold(block: ItemBlock, item: np.ndarray, cuts: np.ndarray, cfg: ModelConfig = DEFAULT_CONFIG,
         detail: bool = False) -> Folded:
    """Run the season for candidates (``item`` index, ``cuts`` (n, 5) ladder).

    Until a later cut tells them apart, neighbours whose first cuts agree have the
    same season.  It is folded once for such a run of candidates.  Runs split when a
    stage starts, so the season goes stage by stage: all items start theirs together,
    and those with the longest one come first, so that the ones still in it are a prefix.
    """
    n = len(item)
    new_from = np.zeros(n, dtype=np.int8) if detail else _new_from(item, cuts)
    first_open = block.on_hand - block.predicted
    if cfg.floor_opening_stock:
        first_open = np.maximum(first_open, 0.0)

    # What all ladders of an item have in common.
    begin, end = (int(item.min()), int(item.max()) + 1) if n else (0, 0)
    own = slice(begin, end)
    since = np.minimum(block.starts[own] - block.starts[own, :1], block.horizon[own, None])
    length = np.diff(since, axis=1, append=block.horizon[own, None])  # weeks of each stage
    t_max = int(block.horizon[own].max()) if n else 0
    # Basics skip the fade and the seasonality.
    trend = block.hr[own] * block.lr[own] * np.where(block.basic, 1.0, block.seasonality)[own, None]
    paid = block.pp[own] * (block.reg_price * block.ptd)[own, None]
    weeks = {name: np.zeros((n, max(t_max, 1))) for name in ("demand", "opening", "closing", "ticket")} if detail else {}

    out = np.zeros((4, n))
    done = np.zeros(n, dtype=bool)
    place = np.zeros(n, dtype=np.int64)  # of each run in the state, by its first candidate
    state = np.zeros((7, 0))
    for s in range(MAX_STAGES):
        heads = np.flatnonzero((new_from <= s) & (length[:, s] > 0)[item - begin])
        if len(heads) == 0:
            continue
        lasts = length[item[heads] - begin, s]
        order = np.argsort(-lasts.astype(np.int16), kind="stable")
        lasts, runs = lasts[order], heads[order]
        it = item[runs]
        here = it - begin
        cut = cuts[runs, s]
        if s == 0:
            before, off = block.disc_cents[it], block.disc[it]
            unchanged = (cut == before) & (block.clearance[it] == 1)
            state = np.zeros((7, len(runs)))
            state[0], state[1], state[2], state[3] = block.predicted[it], first_open[it], _breakage(block, it, block.on_hand[it]), block.fee[it]
        else:
            before = cuts[runs, s - 1]
            off = before / 100.0
            unchanged = cut == before
            state = state.take(place[np.maximum.accumulate(np.where(new_from[heads] < s, heads, 0))[order]], axis=1)
        place[runs] = np.arange(len(runs))
        demand, open_, prev_brk, fee, revenue, ticks, peak = state

        left = 1 - cut / 100.0
        with np.errstate(all="ignore"):
            lift = np.power(left / (1 - off), block.pe[it] * block.depth[it, cut // STEP])
            demand *= lift
            demand *= cfg.sign_lift
            fade = np.minimum(np.power((cfg.decline * lift + (1 - cfg.decline)) / lift, cfg.fade_exponent), 1.0)
        fade[block.basic[it]] = 1.0
        if cfg.charge_every_change:
            due = np.where(unchanged, 0.0, block.fee[it])
        else:
            # Only while every week so far has started a stage.
            fee[unchanged | (since[:, s] > s)[here]] = 0.0
            due = fee
        ticket = due * open_
        ticks += ticket

        week = since[:, s]
        items = np.arange(end - begin)
        for k, a in enumerate(np.searchsorted(-lasts, -np.arange(lasts[0]), side="left").tolist()):
            demand, open_, prev_brk, revenue, peak = (x[:a] for x in (demand, open_, prev_brk, revenue, peak))
            it, here = it[:a], here[:a]
            now = np.minimum(week + k, t_max - 1)
            brk = _breakage(block, it, open_)
            np.subtract(brk, prev_brk, out=prev_brk)
            prev_brk += 1
            with np.errstate(all="ignore"):
                demand *= np.minimum(prev_brk, 1.0, out=prev_brk)
                demand *= trend[items, now].take(here)
                if 1 <= k <= cfg.fade_weeks:
                    demand *= fade[:a]
            prev_brk[:] = brk
            units = np.minimum(demand, open_)
            if detail:
                at = runs[:a], now[here]
                weeks["demand"][at], weeks["opening"][at] = demand, open_
                if k == 0:
                    weeks["ticket"][at] = ticket
            open_ -= units
            if detail:
                weeks["closing"][at] = open_
            units *= left[:a]
            units *= paid[items, now].take(here)
            revenue += units
            net = block.salvage[own].take(here)
            net *= open_
            net += revenue
            net -= ticks[:a]
            np.fmax(peak, net, out=peak)
        ended = np.flatnonzero((since[:, s] + length[:, s] == block.horizon[own])[item[runs] - begin])
        demand, open_, prev_brk, fee, revenue, ticks, peak = state
        net = revenue + block.salvage[item[runs]] * open_ - ticks
        for values, result in zip(out, (net, peak, open_, revenue)):
            values[runs[ended]] = result[ended]
        done[runs[ended]] = True
    if not done.all():
        out = out.take(np.maximum.accumulate(np.where(done, np.arange(n), 0)), axis=1)
    net, peak, stock, revenue = out
    return Folded(final_net=net, peak_net=peak, final_stock=stock, units=first_open[item] - stock, revenue=revenue,
                  weekly=_weekly(block, item, cuts, weeks) if detail else None)


def _weekly(block: ItemBlock, item: np.ndarray, cuts: np.ndarray, weeks: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """All figures of each candidate and week, from its demand, stock and re-ticketing."""
    span = weeks["demand"].shape[1]
    of = lambda values: values[item, :span] if values.ndim == 2 else values[item][:, None]
    valid = np.arange(span) < block.horizon[item][:, None]
    stage, start, price = of(block.stage), of(block.is_start), of(block.reg_price)
    cut = np.take_along_axis(cuts, stage, axis=1)
    off = cut / 100.0
    before = np.concatenate([of(block.disc), off[:, :-1]], axis=1)
    opening, closing = weeks["opening"], weeks["closing"]
    units = np.minimum(weeks["demand"], opening)
    revenue = (1 - off) * price * units * of(block.ptd) * of(block.pp)
    cost = of(block.cost) * units
    margin = revenue - cost
    cmd = price * (before - off) * opening
    cmd[:, 0] = np.where(block.clearance[item] == 0, -price[:, 0] * off[:, 0] * opening[:, 0], cmd[:, 0])
    with np.errstate(all="ignore"):
        rate = np.where(revenue > 0, margin / revenue, 0.0)
    net = np.cumsum(revenue, axis=1) + of(block.salvage) * closing - np.cumsum(weeks["ticket"], axis=1)
    return weeks | {"valid": valid, "week": of(block.weeks), "stage": stage + 1, "cut": cut, "is_start": start, "units": units,
                    "price": price * (1 - off), "revenue": revenue, "cost_of_sales": cost, "margin": margin, "margin_rate": rate,
                    "cmd": cmd, "net": net}


# Ladder dimension as arrays: cuts (rows, 5), lengths, first cuts; rows are
# ordered by length, then first cut, so a (length, first-cut range) is a slice.
_DIM = ladder_dimension_rows(MAX_STAGES)
DIM_CUTS = np.array([list(lad) + [0] * (MAX_STAGES - len(lad)) for lad in _DIM], dtype=np.int64)
DIM_LEN = np.array([len(lad) for lad in _DIM], dtype=np.int64)
DIM_FIRST = DIM_CUTS[:, 0]
_DIM_SORT = DIM_LEN * 1000 + DIM_FIRST
# Each ladder as one number, a byte for each step of 5 points, so that differences of all cuts are one subtraction.
DIM_CODE = DIM_CUTS // STEP @ (1 << 8 * np.arange(MAX_STAGES))


def candidate_slices(md_count: np.ndarray, f_lo: np.ndarray, f_hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each item's ladders (same length, first cut in range) begin in the dimension, and how many there are."""
    lo_idx = np.searchsorted(_DIM_SORT, md_count * 1000 + f_lo, side="left")
    hi_idx = np.searchsorted(_DIM_SORT, md_count * 1000 + f_hi, side="right")
    return lo_idx, np.maximum(hi_idx - lo_idx, 0)


def candidate_rows(block: ItemBlock, f_lo: np.ndarray, f_hi: np.ndarray, f_pruned: np.ndarray, start: int = 0,
                   stop: int | None = None):
    """Dimension rows of the items ``start`` to ``stop``: same length, first cut in range, not pruned."""
    lo_idx, counts = (x[start:stop] for x in candidate_slices(block.md_count, f_lo, f_hi))
    total = int(counts.sum())
    item = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    pos = np.arange(total, dtype=np.int64) - np.repeat(np.cumsum(counts) - counts, counts)
    rows = np.repeat(lo_idx, counts) + pos
    item += start
    keep = DIM_FIRST[rows] != f_pruned[item]
    return item[keep], rows[keep]


def item_chunks(counts: np.ndarray, limit: int):
    """Split items into consecutive chunks of at most ``limit`` candidates (one item at least)."""
    start = 0
    n = len(counts)
    while start < n:
        total = 0
        end = start
        while end < n and (end == start or total + counts[end] <= limit):
            total += counts[end]
            end += 1
        yield start, end
        start = end
