"""Questions planners ask about the recommended ladders.

Each study scores an item's guideline-compliant ladders where the item lies and
returns one or a few rows for it, so no ladder travels.  All take the saved
items of :func:`study_inputs`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.functions.rounding import cents
from shelfcut.operators import ladders, reports, scoring
from shelfcut.operators.scoring import Candidates

#: Stock below this counts as sold out.
NOTHING_LEFT = 1e-6

#: Attributes that the studies report by; ``org`` is upper-cased.
ATTRIBUTES = ["h2", "h5", "store", "plan_name", "rule_set"]


def study_inputs(bounded_items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the season model needs of each item, with the attributes that studies report by."""
    bounds = [bound.alias(f"{end}_{rule}") for rule in ladders.RULE_SETS
              for end, bound in zip(("lo", "hi"), ladders.rule_bounds(F.lit(rule)))]
    return scoring.kernel_inputs(bounded_items, cfg, attributes=[F.upper("org").alias("org"), *ATTRIBUTES, *bounds])


def _each_item(items: DataFrame, cfg: ModelConfig, study: Callable[[Candidates], pa.Table], schema: str, lo: str = "lo",
               hi: str = "hi") -> DataFrame:
    """Run a study over the ladders whose first cut lies within two columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in scoring.candidates(batches, cfg, lo, hi):
            if len(chunk.rows):
                yield from study(chunk).to_batches()

    return scoring.spread(items, cfg).mapInArrow(run, schema)


def optimal_ladders(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Best legit ladder of each item by final net revenue, ties to the smallest ladder."""

    def study(chunk: Candidates) -> pa.Table:
        net = chunk.season().final_net
        best = chunk.best(net)
        best = best[best >= 0]
        return pa.table({"key": chunk.column("key", best), "ladder": chunk.ladders(best), "net_rev": net[best]})

    return _each_item(items, cfg, study, "key string, ladder array<int>, net_rev double")


def elasticity_stress(items: DataFrame, factors: tuple[float, ...] = (0.8, 1.2), cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How the optima hold up if shoppers react to price more or less than assumed.

    Per chain, division and factor on price elasticity: items, those whose best ladder is
    another one then (``changed``), and the net revenue of keeping the original optima
    (``kept_net``) and of the best ladders (``best_net``).
    """

    def study(chunk: Candidates) -> pa.Table:
        optimum = chunk.best(chunk.season().final_net)
        tables = []
        for factor in factors:
            net = chunk.season(elasticity=factor).final_net
            best = chunk.best(net)
            both = (best >= 0) & (optimum >= 0)
            new, old = best[both], optimum[both]
            tables.append(pa.table({
                "org": chunk.column("org", new), "h2": chunk.column("h2", new), "factor": np.full(len(new), factor),
                "changed": new != old, "kept_net": net[old], "best_net": net[new],
            }))
        return pa.concat_tables(tables)

    rows = _each_item(items, cfg, study, "org string, h2 int, factor double, changed boolean, kept_net double, best_net double")
    return rows.groupBy("org", "h2", "factor").agg(
        F.count("*").alias("items"), F.count_if("changed").alias("changed"), F.sum("kept_net").alias("kept_net"),
        F.sum("best_net").alias("best_net"))


def guideline_comparison(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each pricing guideline would earn every chain and division.

    Every item is optimised under each rule set.  Returns per chain, division and rule set
    whether the chain follows it (``in_force``), the items, those whose optimum it would
    change, and the optima's total net revenue.
    """
    ranges = {end: [F.col(f"{end}_{rule}") for rule in ladders.RULE_SETS] for end in ("lo", "hi")}
    items = items.withColumns({"lowest": F.least("lo", *ranges["lo"]), "highest": F.greatest("hi", *ranges["hi"])})

    def study(chunk: Candidates) -> pa.Table:
        net = chunk.season().final_net
        present = chunk.best(net, chunk.within("lo", "hi"))
        tables = []
        for rule in ladders.RULE_SETS:
            best = chunk.best(net, chunk.within(f"lo_{rule}", f"hi_{rule}"))
            both = (best >= 0) & (present >= 0)
            new = best[both]
            tables.append(pa.table({
                "org": chunk.column("org", new), "h2": chunk.column("h2", new), "followed": chunk.column("rule_set", new),
                "rule_set": pa.array([rule] * len(new), pa.string()), "changed": new != present[both], "net_rev": net[new],
            }))
        return pa.concat_tables(tables)

    rows = _each_item(items, cfg, study, "org string, h2 int, followed string, rule_set string, changed boolean, net_rev double",
                      "lowest", "highest")
    return rows.groupBy("org", "h2", "rule_set", (F.col("followed") == F.col("rule_set")).alias("in_force")).agg(
        F.count("*").alias("items"), F.count_if("changed").alias("changed"), F.sum("net_rev").alias("net_rev")
    ).select("org", "h2", "rule_set", "in_force", "items", "changed", "net_rev")


def sellout_ladder(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Best legit ladder of each item that leaves no stock, beside its optimum; NULL where none sells out."""

    def study(chunk: Candidates) -> pa.Table:
        season = chunk.season()
        optimum = chunk.best(season.final_net)
        clearing = chunk.best(season.final_net, season.final_stock < NOTHING_LEFT)[optimum >= 0]
        optimum = optimum[optimum >= 0]
        return pa.table({
            "key": chunk.column("key", optimum),
            "ladder": scoring.ladder_lists(np.where(clearing >= 0, chunk.rows[clearing], -1)),
            "net_rev": pa.array(season.final_net[clearing], mask=clearing < 0),
            "optimal_net": season.final_net[optimum],
            "optimal_left": season.final_stock[optimum],
        })

    return _each_item(items, cfg, study, "key string, ladder array<int>, net_rev double, optimal_net double, optimal_left double")


def single_cut_whatif(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The real alternatives of items with a single markdown, up to 15 points around the optimum.

    One row per item and feasible cut, legit or not, by its distance from the optimum's
    (``depth``); nothing is imputed.
    """
    reach = max(cfg.depths)

    def study(chunk: Candidates) -> pa.Table:
        season, legit = chunk.season(), chunk.within("lo", "hi")
        optimum = chunk.best(season.final_net, legit)
        centre = np.where(optimum >= 0, chunk.first_cut[optimum], -1)[chunk.item - chunk.items.start]
        depth = chunk.first_cut - centre
        near = np.flatnonzero((centre >= 0) & (np.abs(depth) <= reach))
        return pa.table({
            "key": chunk.column("key", near), "depth": depth[near].astype(np.int32),
            "cut": chunk.first_cut[near].astype(np.int32), "legit": legit[near], "units": season.units[near],
            "revenue": season.revenue[near], "final_stock": season.final_stock[near],
            "net_rev": season.final_net[near], "peak_net": season.peak_net[near],
        })

    schema = ("key string, depth int, cut int, legit boolean, units double, revenue double, final_stock double, "
              "net_rev double, peak_net double")
    return _each_item(items.where("md_count = 1"), cfg, study, schema, "f_lo", "f_hi")


def price_changes(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ticket price changes that carry out the optimal ladders.

    One row per item and cut whose price in whole cents differs from the one before, with
    the stock to re-ticket at the start of that week.  Commas in text become hyphens.
    """

    def study(chunk: Candidates) -> pa.Table:
        best = chunk.best(chunk.season().final_net)
        chosen = chunk.only(np.sort(best[best >= 0]))
        weekly = chosen.season(detail=True).weekly
        ladder, week = np.nonzero(weekly["valid"] & (weekly["is_start"] == 1))
        names = ("key", "org", "store", "plan_name", "reg_price", "disc")
        return pa.table({name: chosen.column(name, ladder) for name in names} | {
            "md_seq": weekly["stage"][ladder, week].astype(np.int32), "week": weekly["week"][ladder, week].astype(np.int32),
            "percent_off": weekly["cut"][ladder, week].astype(np.int32), "units": weekly["opening"][ladder, week],
            "previous": np.where(weekly["stage"][ladder, week] > 1, weekly["cut"][ladder, week - 1], np.nan),
        })

    schema = ("key string, org string, store int, plan_name string, reg_price double, disc double, md_seq int, week int, "
              "percent_off int, units double, previous double")
    rows = _each_item(items, cfg, study, schema)
    off = F.when(F.col("md_seq") > 1, F.col("previous") / 100).otherwise(F.col("disc"))
    priced = rows.withColumns({
        "old_price": cents(F.col("reg_price") * (1 - off)),
        "new_price": cents(F.col("reg_price") * (1 - F.col("percent_off") / 100)),
    })
    return priced.where("new_price <> old_price").select(
        F.translate("key", ",", "-").alias("key"), "md_seq", F.translate("org", ",", "-").alias("org"), "store",
        F.translate("plan_name", ",", "-").alias("plan_name"), reports.fiscal_week(F.col("week"), cfg).cast("int").alias("fiscal_week"),
        "percent_off", "old_price", "new_price", "units")
