"""Scoring every feasible ladder of every item, and weekly projection.

Items are hash-partitioned by key, with a partition count that follows the
number of ladders, so the CPU-heavy fold is spread evenly over the cluster and
AQE does not merge the (small) item rows into a few tasks.  Each task expands its items against the
rule-derived ladder dimension in memory, so an item's curves are never copied
once per candidate through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.functions.binding import once
from shelfcut.operators import recurrence as R
from shelfcut.operators.ladders import WHATIF_MARGIN, candidate_total, first_cut_range, ladder_dimension_counts


def _wrap(x: Column, weeks_per_year: int) -> Column:
    return F.when(x > weeks_per_year, x - weeks_per_year).otherwise(x)


def _lookup(m: Column, k: Column, default: float) -> Column:
    return F.coalesce(F.try_element_at(m, k), F.lit(default))


def week_factor_columns(cfg: ModelConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Ladder-independent per-week factors as arrays over the selling weeks.

    ``hr`` holiday ratio H[c]/H[p] (a zero H[p] counts as 1), ``lr`` promotion
    lift ratio E[c]/E[p], ``pp`` promotion price factor
    (1 - 0.01 X[c]) A[c] + (1 - A[c]), with c = wrap(w), p = wrap(w - 1).
    """
    weeks = F.sequence(F.element_at("starts", 1), F.col("out_week"))
    h = F.map_from_entries("holiday")
    e = F.map_from_entries("lift")
    a = F.map_from_entries("share")
    x = F.map_from_entries("percent")
    y = cfg.weeks_per_year

    def hr(h: Column, w: Column) -> Column:
        hp = _lookup(h, _wrap(w - 1, y), 1.0)
        return _lookup(h, _wrap(w, y), 1.0) / F.when(hp == 0, F.lit(1.0)).otherwise(hp)

    def lr(e: Column, w: Column) -> Column:
        return _lookup(e, _wrap(w, y), 1.0) / _lookup(e, _wrap(w - 1, y), 1.0)

    def pp(a: Column, x: Column, w: Column) -> Column:
        share = _lookup(a, _wrap(w, y), 0.0)
        return (F.lit(1.0) - _lookup(x, _wrap(w, y), 0.0) * F.lit(0.01)) * share + (F.lit(1.0) - share)

    return {
        "weeks": weeks,
        "hr": once(h, lambda h: F.transform(weeks, lambda w: hr(h, w))),
        "lr": once(e, lambda e: F.transform(weeks, lambda w: lr(e, w))),
        "pp": once(a, lambda a: once(x, lambda x: F.transform(weeks, lambda w: pp(a, x, w)))),
    }


def item_week_factors(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per valid item and selling week with its demand and price factors."""
    f = week_factor_columns(cfg)
    z = F.arrays_zip(
        f["weeks"].alias("week"), f["hr"].alias("holiday_ratio"), f["lr"].alias("lift_ratio"),
        f["pp"].alias("promo_price"),
    )
    return items.select("key", "starts", F.inline(z)).select(
        "key",
        F.col("week").cast("int"),
        _wrap(F.col("week"), cfg.weeks_per_year).cast("int").alias("cal_week"),
        F.size(F.filter("starts", lambda s: s <= F.col("week"))).cast("int").alias("stage"),
        F.array_contains("starts", F.col("week")).alias("is_start"),
        "holiday_ratio",
        "lift_ratio",
        "promo_price",
    )


KERNEL_ITEM_COLUMNS = [
    "key", "md_count", "reg_price", "disc", "on_hand", "predicted_sale", "initial_pe", "seasonality",
    "ptd_ratio", "sub", "sal_value", "clearance_flag_final", "starts", "out_week", "depth_factors", "breakage",
]


def kernel_inputs(bounded_items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, with_cost: bool = False,
                  attributes: list[Column] | None = None) -> DataFrame:
    """The narrow per-item row the fold needs (explicit select: no column travels in vain)."""
    f = week_factor_columns(cfg)
    extra = [F.coalesce(F.col("cost"), F.col("reg_price") * 0.25).alias("cost")] if with_cost else []
    extra += attributes or []
    return bounded_items.select(
        *KERNEL_ITEM_COLUMNS,
        F.coalesce(F.col("season_cd").isin(*cfg.basics), F.lit(False)).alias("is_basic"),
        "md0", "lo", "hi",
        *[v.alias(k) for k, v in first_cut_range(cfg).items()],
        f["hr"].alias("hr"), f["lr"].alias("lr"), f["pp"].alias("pp"),
        *extra,
    )


SCORE_SCHEMA = "key string, md_count int, ladder array<int>, legit boolean, net_rev double, peak_net double"


def _group_max(group: np.ndarray, score: np.ndarray, n_groups: int) -> np.ndarray:
    best = np.full(n_groups, -np.inf)
    np.maximum.at(best, group, score)
    return best


def _best_per_group(group: np.ndarray, score: np.ndarray, cuts: np.ndarray, n_groups: int) -> np.ndarray:
    """Index of the best row per group: highest score, then the smallest ladder."""
    tied = np.nonzero(score == _group_max(group, score, n_groups)[group])[0]
    keys = tuple(cuts[tied, i] for i in range(cuts.shape[1] - 1, -1, -1)) + (group[tied],)
    order = tied[np.lexsort(keys)]
    g = group[order]
    first = np.ones(len(g), dtype=bool)
    first[1:] = g[1:] != g[:-1]
    return order[first]


def what_if_candidates(item: np.ndarray, cuts: np.ndarray, md_count: np.ndarray, score: np.ndarray,
                       legit: np.ndarray, n_items: int, margin: int, exact: bool) -> np.ndarray:
    """Mask of rows later stages can use: first cut within ``margin`` of the optimum's.

    With ``exact`` False it also drops rows that no scenario can select: only
    the optimum, first-cut moves, parallel and leading-cut shifts, and the
    best ladder per first cut are kept.  It is a superset of what the Spark
    windows select, computed where all of an item's ladders already are.
    """
    keep = np.zeros(len(item), dtype=bool)
    lg = np.nonzero(legit)[0]
    if len(lg) == 0:
        return keep
    best = lg[_best_per_group(item[lg], score[lg], cuts[lg], n_items)]
    opt = np.zeros((n_items, cuts.shape[1]), dtype=np.int64)
    has_opt = np.zeros(n_items, dtype=bool)
    opt[item[best]] = cuts[best]
    has_opt[item[best]] = True
    depths = cuts - opt[item]
    d1 = depths[:, 0]
    keep = has_opt[item] & (np.abs(d1) <= margin)
    if exact:
        return keep
    used = np.arange(cuts.shape[1])[None, :] < md_count[item][:, None]
    is_opt = (depths == 0).all(axis=1)
    moved = d1 != 0
    first_cut = moved & (depths[:, 1:] == 0).all(axis=1)
    same = depths == d1[:, None]
    parallel = moved & np.where(used, same, True).all(axis=1)
    lead = np.zeros(len(item), dtype=bool)
    for k in (2, 3, 4):
        lead |= moved & same[:, :k].all(axis=1) & (depths[:, k:] == 0).all(axis=1)
    # Best score per (item, first cut), ties included: the windows break them.
    by_first = item * 20 + cuts[:, 0] // 5
    top = score == _group_max(by_first, score, n_items * 20)[by_first]
    return keep & (is_opt | first_cut | parallel | lead | top)


@dataclass
class Candidates:
    """Ladders of consecutive items of an Arrow batch.

    Ladders of one item stand together, smallest first; items with a longer season come first.
    """

    batch: pa.RecordBatch
    block: R.ItemBlock
    items: range  # the items concerned, by their row in the batch
    item: np.ndarray  # for each ladder the row of its item
    rows: np.ndarray  # and its row in the ladder dimension
    cfg: ModelConfig

    @property
    def cuts(self) -> np.ndarray:
        return R.DIM_CUTS[self.rows]

    @property
    def first_cut(self) -> np.ndarray:
        return R.DIM_FIRST[self.rows]

    def within(self, lo: str, hi: str) -> np.ndarray:
        """Ladders whose first cut lies within two columns of their item."""
        low, high = R._col(self.batch, lo, np.int64, 0), R._col(self.batch, hi, np.int64, -1)
        return (self.first_cut >= low[self.item]) & (self.first_cut <= high[self.item])

    def season(self, elasticity: float = 1.0, detail: bool = False) -> R.Folded:
        """Run the season for every ladder, with price elasticity multiplied by a factor."""
        block = self.block if elasticity == 1 else replace(self.block, pe=self.block.pe * elasticity)
        return R.fold(block, self.item, self.cuts, self.cfg, detail)

    def best(self, net: np.ndarray, allowed: np.ndarray | None = None) -> np.ndarray:
        """For each of ``items`` its best ladder among the allowed ones, or -1.

        Nets are compared as 32-bit floats; ties go to the smallest ladder.
        """
        out = np.full(len(self.items), -1)
        use = np.arange(len(net)) if allowed is None else np.flatnonzero(allowed)
        if len(use):
            score, item = net[use].astype(np.float32), self.item[use]
            starts = np.flatnonzero(np.diff(item, prepend=-1))
            top = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, starts), np.diff(np.append(starts, len(use)))))
            top = top[np.diff(item[top], prepend=-1) != 0]
            out[item[top] - self.items.start] = use[top]
        return out

    def only(self, which: np.ndarray) -> Candidates:
        """Some of the ladders, given in their present order."""
        return replace(self, item=self.item[which], rows=self.rows[which])

    def column(self, name: str, which: np.ndarray) -> pa.Array:
        """A column of the batch for the items of some ladders."""
        return self.batch.column(self.batch.schema.get_field_index(name)).take(pa.array(self.item[which]))

    def ladders(self, which: np.ndarray) -> pa.Array:
        """Some ladders as lists of cuts."""
        return ladder_lists(self.rows[which])


def ladder_lists(rows: np.ndarray) -> pa.Array:
    """Ladders of the dimension as lists of cuts; a row of -1 is no ladder."""
    sizes = np.where(rows >= 0, R.DIM_LEN[rows], 0)
    used = np.arange(R.MAX_STAGES) < sizes[:, None]
    ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32(), mask=np.append(rows < 0, False))
    return pa.ListArray.from_arrays(ends, pa.array(R.DIM_CUTS[rows][used], pa.int32()))


def candidates(batches: Iterable[pa.RecordBatch], cfg: ModelConfig = DEFAULT_CONFIG, lo: str = "f_lo",
               hi: str = "f_hi") -> Iterator[Candidates]:
    """The ladders of all items, built for a few items at a time.

    ``lo`` and ``hi`` name the columns that bound the first cut.  At most
    ``candidates_per_chunk`` ladders exist at once, or those of one item.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        block = R.item_block(batch, cfg)
        low, high, pruned = R._col(batch, lo, np.int64, 0), R._col(batch, hi, np.int64, -1), R._col(batch, "f_pruned", np.int64, -1)
        _, counts = R.candidate_slices(block.md_count, low, high)
        for start, stop in R.item_chunks(counts, cfg.candidates_per_chunk):
            item, rows = R.candidate_rows(block, low, high, pruned, start, stop)
            order = np.argsort(-block.horizon[item], kind="stable")
            yield Candidates(batch, block, range(start, stop), item[order], rows[order], cfg)


def _score_batches(batches, cfg: ModelConfig, prefilter: str | None):
    for chunk in candidates(batches, cfg):
        res, cuts, legit = chunk.season(), chunk.cuts, chunk.within("lo", "hi")
        if prefilter is None or len(cuts) == 0:
            idx = np.arange(len(cuts))
        else:
            idx = np.nonzero(what_if_candidates(chunk.item, cuts, chunk.block.md_count, res.final_net.astype(np.float32), legit,
                                                chunk.block.n, WHATIF_MARGIN, exact=prefilter == "depth"))[0]
        yield pa.RecordBatch.from_arrays(
            [chunk.column("key", idx), chunk.column("md_count", idx), chunk.ladders(idx), pa.array(legit[idx]),
             pa.array(res.final_net[idx]), pa.array(res.peak_net[idx])],
            names=["key", "md_count", "ladder", "legit", "net_rev", "peak_net"])


def scoring_tasks(inputs: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> int:
    """Number of tasks that leaves each about ``candidates_per_task`` ladders.

    It counts the ladders first, so ``inputs`` should be cheap to read twice.
    """
    spark = inputs.sparkSession
    total = candidate_total(inputs, ladder_dimension_counts(spark)).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism * 2, -(-total // cfg.candidates_per_task))


def spread(inputs: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, tasks: int | None = None) -> DataFrame:
    """Deal items over tasks, since ladders cost far more than the items' bytes suggest."""
    return inputs.repartition(tasks or scoring_tasks(inputs, cfg), "key")


def score_ladders(inputs: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, prefilter: str | None = None,
                  tasks: int | None = None) -> DataFrame:
    """End-of-season net revenue of every feasible ladder of every item.

    ``inputs`` comes from :func:`kernel_inputs`.  ``prefilter`` trims rows in
    the task that scored them, before anything is shuffled: ``"depth"`` keeps
    ladders whose first cut lies within the what-if margin of the item's
    optimum; ``"scenarios"`` keeps only ladders a what-if scenario can pick.
    """
    return spread(inputs, cfg, tasks).mapInArrow(lambda it: _score_batches(it, cfg, prefilter), SCORE_SCHEMA)


WEEKLY_FIELDS = [
    ("week", T.IntegerType()), ("stage", T.IntegerType()), ("cut", T.IntegerType()), ("is_start", T.BooleanType()),
    ("demand", T.DoubleType()), ("opening", T.DoubleType()), ("units", T.DoubleType()), ("closing", T.DoubleType()),
    ("price", T.DoubleType()), ("revenue", T.DoubleType()), ("cost_of_sales", T.DoubleType()),
    ("margin", T.DoubleType()), ("margin_rate", T.DoubleType()), ("cmd", T.DoubleType()), ("ticket", T.DoubleType()),
    ("net", T.DoubleType()),
]


def _project_batches(batches, cfg: ModelConfig, carry: list[str], schema: T.StructType):
    arrow_schema = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        block = R.item_block(batch, cfg)
        ladders = R._list_to_matrix(batch.column(batch.schema.get_field_index("ladder")), R.MAX_STAGES, 0, np.int64)
        item = np.arange(block.n, dtype=np.int64)
        order = np.argsort(-block.horizon, kind="stable")
        item = item[order]
        res = R.fold(block, item, ladders[item], cfg, detail=True)
        w = res.weekly
        valid = w["valid"]
        cand, t = np.nonzero(valid)
        src = item[cand]
        cols = [batch.column(batch.schema.get_field_index(c)).take(pa.array(src)) for c in carry]
        for name, typ in WEEKLY_FIELDS:
            v = w[name][cand, t]
            if isinstance(typ, T.IntegerType):
                cols.append(pa.array(v.astype(np.int32)))
            elif isinstance(typ, T.BooleanType):
                cols.append(pa.array(v.astype(bool)))
            else:
                cols.append(pa.array(v.astype(np.float64)))
        if arrow_schema is None:
            arrow_schema = pa.schema([(c, batch.schema.field(c).type) for c in carry]
                                     + [(n, pa.int32() if isinstance(t_, T.IntegerType) else pa.bool_()
                                         if isinstance(t_, T.BooleanType) else pa.float64())
                                        for n, t_ in WEEKLY_FIELDS])
        yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)


def project_weeks(inputs: DataFrame, carry: list[str], cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly figures of given ladders: one row per input row and selling week.

    ``inputs`` holds the :func:`kernel_inputs` columns (with cost) plus a
    ``ladder`` column; ``carry`` columns are copied to every output row.
    """
    schema = T.StructType(
        [inputs.schema[c] for c in carry] + [T.StructField(n, t) for n, t in WEEKLY_FIELDS]
    )
    return inputs.mapInArrow(lambda it: _project_batches(it, cfg, carry, schema), schema)
