"""Weekly projection of selected ladders, with stage and season figures.

The fold runs in :func:`shelfcut.operators.selection.project_ladders`, which gives
each ladder its weeks; here they become the five padded stages and the season
totals, row by row.  A ladder has at most five stages and its weeks are bounded
by the calendar, so every list has a fixed upper size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.operators import scoring, selection

MAX_STAGES = 5

# Item attributes carried from the snapshot into every projected row.
ITEM_ATTRIBUTES = ["org", "plan_name", "store_grp", "season_cd", "h1", "h2", "h3", "h4"]


#: What a projected ladder keeps of its tags and its item.
CARRY = ["key", "ladder", "md_count", "depth", "legit", "is_optimum", "scenario1", "scenario2", "scenario3", "slots",
         *[f"item_{c}" for c in ITEM_ATTRIBUTES], "ib", "cost", "sal_value", "reg_price", "disc"]


#: What the summary of a projected ladder needs.
LADDER = ["key", "ladder", "md_count", "cost", "sal_value"]


def projection_inputs(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, extra: Sequence[str] = ()) -> DataFrame:
    """What the fold and the reports need of each bounded item."""
    attributes = [F.col(c).alias(f"item_{c}") for c in ITEM_ATTRIBUTES]
    attributes += [F.coalesce(F.col("initial_buy"), F.lit(0.0)).alias("ib"), *[F.col(c) for c in extra]]
    return scoring.kernel_inputs(items, cfg, with_cost=True, attributes=attributes)


def project_ladders(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, extra: Sequence[str] = ()) -> DataFrame:
    """The optimum and every what-if ladder of saved, bounded items, each with its ``weeks``.

    ``extra`` names further item columns to keep.
    """
    return selection.project_ladders(projection_inputs(items, cfg, extra), [*CARRY, *extra], cfg)


def project_items(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, extra: Sequence[str] = ()) -> DataFrame:
    """The same, one row per ladder and week (see ``scoring.WEEKLY_FIELDS``)."""
    return project_ladders(items, cfg, extra).select(*CARRY, *extra, F.inline("weeks"))


#: Weekly figures that a season's summary is made of, and those that it keeps.
_KEPT = ["week", "stage", "cut", "revenue", "margin", "cmd", "closing", "margin_rate", "cost_of_sales", "units", "demand", "price"]
_USED = [*_KEPT, "net"]

_STAGE = ("stage int, used boolean, revenue double, cmd double, cost double, units double, margin double, price double, "
          "closing double, wos double")
_TOTALS = "final_net double, peak_net double, final_oh double, sold_cost double, tot_margin double, tot_units double, tot_cmd double"


def _with_weeks(weekly: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Weekly rows gathered by ladder, in order.  All other columns are constant for a ladder."""
    aggs = [F.first(c).alias(c) for c in carry if c not in ("key", "ladder")]
    return weekly.groupBy("key", "ladder").agg(*aggs, F.array_sort(F.collect_list(F.struct(*_USED))).alias("weeks"))


def season_figures(weeks: pa.Array, md_count: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Season totals and the five stages of ladders, from a list of weeks for each."""
    n, flat, sizes = len(weeks), weeks.flatten(), weeks.value_lengths().to_numpy()
    w = {c: flat.field(c).to_numpy(zero_copy_only=False) for c in _USED}
    owner, starts = np.repeat(np.arange(n), sizes), np.cumsum(sizes) - sizes
    final = starts + sizes - 1
    total = lambda c: np.bincount(owner, w[c], n)
    out = {
        "final_net": w["net"][final], "peak_net": np.maximum(np.maximum.reduceat(w["net"], starts), 0.0), "final_oh": w["closing"][final],
        "sold_cost": total("cost_of_sales"), "tot_margin": total("margin"), "tot_units": total("units"), "tot_cmd": total("cmd"),
    }
    place = owner * MAX_STAGES + w["stage"] - 1
    last = np.full(n * MAX_STAGES, -1)
    np.maximum.at(last, place, np.arange(len(place)))
    reached = last >= 0
    by_stage = lambda c: np.bincount(place, w[c], n * MAX_STAGES)
    at_end = lambda values: np.where(reached, values[last], 0.0)
    with np.errstate(all="ignore"):
        supply = np.where(w["demand"] <= 0, 0.0, w["closing"] / w["demand"])
    stage = np.tile(np.arange(1, MAX_STAGES + 1, dtype=np.int32), n)
    used = stage <= np.repeat(md_count, MAX_STAGES)
    closing = at_end(w["closing"]).reshape(n, MAX_STAGES)
    for s in range(1, MAX_STAGES):
        closing[:, s] = np.where(used[s::MAX_STAGES], closing[:, s], closing[:, s - 1])
    revenue, cost = by_stage("revenue"), by_stage("cost_of_sales")
    figures = {"stage": stage, "used": used, "revenue": revenue, "cmd": by_stage("cmd"), "cost": cost, "units": by_stage("units"),
               "margin": revenue - cost, "price": at_end(w["price"]), "closing": closing.ravel(), "wos": at_end(supply)}
    rows = pa.StructArray.from_arrays([pa.array(v) for v in figures.values()], list(figures))
    out["stages"] = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * MAX_STAGES), rows)
    return out


def summarise(projected: DataFrame, extra: Sequence[str] = (), with_weeks: bool = True) -> DataFrame:
    """One row per projected ladder: padded stages, season totals, weekly series.

    ``projected`` comes from :func:`project_ladders`, where each ladder has its weeks and
    nothing is shuffled; weekly rows are gathered by ladder first.

    Stage i (1..5): revenue, cmd, cost and units summed over its weeks; margin
    = revenue - cost; price and closing stock of its last week; weeks of
    supply = last week's closing / demand (0 when demand <= 0).  A stage the
    ladder does not reach carries the previous stage's closing stock and zero
    elsewhere, so rolled-up sell-through stays right.

    Season: final and peak (>= 0) net revenue, final stock, salvage, total
    cost of sold and unsold units, summed weekly margin, final margin
    (final net - total cost).  ``with_weeks`` keeps the weekly series too.
    """
    carry = [*CARRY, *extra]
    if "weeks" not in projected.columns:
        projected = _with_weeks(projected, carry)
    ladders = projected.select(*carry, "weeks")
    return ladders.mapInArrow(*_summarising(ladders.schema, carry, with_weeks)).withColumns(season_columns())


def summarise_items(inputs: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, carry: Sequence[str] = CARRY, with_weeks: bool = True) -> DataFrame:
    """:func:`summarise` for the ladders of saved :func:`projection_inputs`, in the task that projects them.

    ``carry`` names the tags and input columns to return besides ``LADDER``.
    """
    carry = list(dict.fromkeys([*LADDER, *carry]))
    project, ladders = selection.projecting(inputs.schema, carry, cfg)
    finish, schema = _summarising(ladders, carry, with_weeks)
    return scoring.spread(inputs, cfg).mapInArrow(lambda batches: finish(project(batches)), schema).withColumns(season_columns())


def _summarising(ladders: T.StructType, carry: Sequence[str], with_weeks: bool) -> tuple[selection.Task, T.StructType]:
    """What a task does to summarise ladders that have their weeks, and the columns it makes."""
    week = ladders["weeks"].dataType.elementType
    kept = [T.StructField("weeks", T.ArrayType(T.StructType([week[c] for c in _KEPT])))] if with_weeks else []
    stages = T.StructField("stages", T.ArrayType(T.StructType.fromDDL(_STAGE)))
    schema = T.StructType([*[ladders[c] for c in carry], *T.StructType.fromDDL(_TOTALS), *kept, stages])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = {c: batch.column(c) for c in carry} | season_figures(batch.column("weeks"), batch.column("md_count").to_numpy())
                if with_weeks:
                    weeks = batch.column("weeks")
                    flat = weeks.flatten()
                    ends = pa.array(np.append(0, np.cumsum(weeks.value_lengths().to_numpy())).astype(np.int32))
                    columns["weeks"] = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([flat.field(c) for c in _KEPT], _KEPT))
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in schema.names})

    return run, schema


def season_columns() -> dict[str, Column]:
    total_cost = F.col("sold_cost") + F.col("final_oh") * F.col("cost")
    return {
        "salvage": F.col("sal_value") * F.col("final_oh"),
        "tot_cost": total_cost,
        "gma_final": F.col("final_net") - total_cost,
    }


def stage_metrics(summary: DataFrame, ids: list[str]) -> DataFrame:
    """One row per projected ladder and stage it reaches."""
    return summary.select(*ids, F.inline("stages")).where("used").drop("used")


def pad_stages(summary: DataFrame, ids: list[str]) -> DataFrame:
    """Exactly five stage rows per projected ladder."""
    return summary.select(*ids, F.inline("stages"))
