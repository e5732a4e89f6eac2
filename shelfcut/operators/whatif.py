"""Completing the 19 what-if slots of every item.

Slots: scenario 0 (the optimum) at depth 0, and scenarios 1, 2, 3 at depths
-15, -10, -5, 5, 10, 15.  A projected ladder fills a slot of its first-cut
depth when its flag pattern (s1, s2, s3) is accepted there: scenario 1 takes
100 and 101, scenario 2 takes 010 and 011, scenario 3 takes 001, 101 and 011.
One ladder may fill two slots; 111 fills none.  An empty slot takes the
optimum's figures under its own label and is marked imputed, so every
scenario totals the same items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcut.config import DEFAULT_CONFIG, ModelConfig


def slot_table(cfg: ModelConfig = DEFAULT_CONFIG) -> list[tuple[int, int, str, str, int]]:
    """(scenario, depth, scenario_type, scenario_id, slot) of the 19 slots, in report order."""
    rows = [(0, 0, "optimal", "Optimal", 0)]
    slot = 1
    for s in (1, 2, 3):
        for d in cfg.depths:
            rows.append((s, d, "custom", f"Scenario {s}[{d}%]", slot))
            slot += 1
    return rows


def _slots_array(cfg: ModelConfig) -> Column:
    return F.array(
        *[
            F.struct(F.lit(s).alias("scenario"), F.lit(d).alias("depth"), F.lit(t).alias("scenario_type"),
                     F.lit(i).alias("scenario_id"), F.lit(n).alias("slot"))
            for s, d, t, i, n in slot_table(cfg)
        ]
    )


def scenario_grid(items: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """19 labelled slots per item (generated in-row: no join)."""
    return items.select("key", F.inline(_slots_array(cfg)))


def slot_labels(df: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds scenario_type, scenario_id and slot from (scenario, depth)."""
    t = F.when(F.col("scenario") == 0, F.lit("optimal")).otherwise(F.lit("custom"))
    i = F.when(F.col("depth") == 0, F.lit("Optimal")).otherwise(
        F.concat(F.lit("Scenario "), F.col("scenario").cast("string"), F.lit("["), F.col("depth").cast("string"),
                 F.lit("%]"))
    )
    pos = F.lit(0)
    for n, d in enumerate(cfg.depths, start=1):
        pos = F.when(F.col("depth") == d, F.lit(n)).otherwise(pos)
    slot = F.when(F.col("scenario") == 0, F.lit(0)).otherwise((F.col("scenario") - 1) * len(cfg.depths) + pos)
    return df.withColumns({"scenario_type": t, "scenario_id": i, "slot": slot})


def with_slots(selected: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``slots``: one bit for each what-if slot that a ladder stands for.

    These are the slots it fills and, for the optimum, all that no ladder of the item fills.
    """
    def bit(scenario: int, fits: Column) -> Column:
        slot = F.lit(0)
        for s, d, _, _, n in slot_table(cfg):
            if s == scenario:
                slot = F.when(F.col("depth") == d, F.lit(1 << n)).otherwise(slot)
        return F.when(fits, slot).otherwise(0)

    fills = F.lit(0)
    for scenario, fits in _accepted().items():
        fills = fills.bitwiseOR(bit(scenario, fits))
    every = (1 << len(slot_table(cfg))) - 1
    taken = F.bit_or("slots").over(Window.partitionBy("key"))
    return selected.withColumn("slots", fills).withColumn(
        "slots", F.when(F.col("is_optimum"), F.col("slots").bitwiseOR(F.lit(every).bitwiseXOR(taken))).otherwise(F.col("slots")))


def slots_of(mask: Column, cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    """The (scenario, depth) of every slot in a set of :func:`with_slots`."""
    each = F.array(*[F.struct(F.lit(s).alias("scenario"), F.lit(d).alias("depth"), F.lit(1 << n).alias("bit")) for s, d, _, _, n in slot_table(cfg)])
    return F.filter(each, lambda slot: mask.bitwiseAND(slot["bit"]) != 0)


def _accepted() -> dict[int, Column]:
    """Which scenarios take a ladder, by its flags."""
    s1, s2, s3 = F.col("scenario1"), F.col("scenario2"), F.col("scenario3")
    return {0: F.col("is_optimum"), 1: s1 & ~s2, 2: s2 & ~s1, 3: s3 & ~(s1 & s2)}


def match_scenarios(projected: DataFrame) -> DataFrame:
    """One row per slot a projected ladder fills: (key, scenario, depth) plus its figures."""
    fills = F.array_compact(F.array(*[F.when(fits, F.lit(scenario)) for scenario, fits in _accepted().items()]))
    return projected.withColumn("scenario", F.explode(fills))


def impute_scenarios(grid: DataFrame, matched: DataFrame, figures: list[str]) -> DataFrame:
    """Every slot of every item with an optimum; empty slots copy the optimum's ``figures``.

    Matched ladders that have their ``slots`` (see :func:`with_slots`) are completed row by
    row, since the optimum's tell what is empty.  Others are looked up for each row of ``grid``.
    """
    if "slots" in matched.columns:
        own = F.array(F.struct("scenario", "depth"))
        stands_for = F.transform(slots_of(F.col("slots")), lambda slot: F.struct(slot["scenario"], slot["depth"]))
        rows = matched.select("key", *figures, F.col("scenario").alias("_fills"),
                              F.inline(F.when(F.col("scenario") == 0, stands_for).otherwise(own)).alias("scenario", "depth"))
        return slot_labels(rows).select(
            "key", "scenario", "depth", "scenario_type", "scenario_id", "slot",
            (F.col("scenario") != F.col("_fills")).alias("is_imputed"), *figures)
    joined = grid.join(matched.select("key", "scenario", "depth", *figures), ["key", "scenario", "depth"], "left")
    opt = F.first(
        F.when(F.col("scenario") == 0, F.struct(*[F.col(c) for c in figures])), ignorenulls=True
    ).over(Window.partitionBy("key"))
    filled = joined.withColumn("_opt", opt).where(F.col("_opt.ladder").isNotNull())
    empty = F.col("ladder").isNull()
    return filled.select(
        "key", "scenario", "depth", "scenario_type", "scenario_id", "slot",
        empty.alias("is_imputed"),
        *[F.when(empty, F.col(f"_opt.{c}")).otherwise(F.col(c)).alias(c) for c in figures],
    )


def explode_weeks(whatif: DataFrame, ids: list[str]) -> DataFrame:
    """One row per filled slot and week."""
    return whatif.select(*ids, F.inline("weeks"))


# The same results stated in DuckDB SQL over the raw tables (views named after them); the tests compare.


def _scenario_grid_sql() -> str:
    from shelfcut.operators.ladders import _with_valid_items_sql

    return f"""
WITH {_with_valid_items_sql()},
s AS (
  SELECT 0 AS scenario, 0 AS depth
  UNION ALL
  SELECT a.s, b.d FROM range(1, 4) a(s), (VALUES (-15), (-10), (-5), (5), (10), (15)) b(d))
SELECT key, CAST(scenario AS INTEGER) AS scenario, CAST(depth AS INTEGER) AS depth,
  CASE WHEN scenario = 0 THEN 'optimal' ELSE 'custom' END AS scenario_type,
  CASE WHEN depth = 0 THEN 'Optimal' ELSE 'Scenario ' || scenario || '[' || depth || '%]' END AS scenario_id,
  CAST(CASE WHEN scenario = 0 THEN 0 ELSE (scenario - 1) * 6
       + CASE depth WHEN -15 THEN 1 WHEN -10 THEN 2 WHEN -5 THEN 3 WHEN 5 THEN 4 WHEN 10 THEN 5 ELSE 6 END END
       AS INTEGER) AS slot
FROM g, s
"""


SCENARIO_GRID_SQL = _scenario_grid_sql()
