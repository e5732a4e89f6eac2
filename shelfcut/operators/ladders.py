"""Pricing-guideline bounds and the feasible markdown ladders of each item.

A ladder is the list of ``md_count`` cuts (percent off, multiples of 5, never
decreasing).  The first cut runs from ``max(lo - 15, 10)`` to
``min(hi + 15, 90)``; each later cut from the previous cut ``m`` to
``cap(m)``.  Ladders are legit when the first cut lies in ``[lo, hi]``.

All ladders of every length form a fixed dimension of 12,213 rows derived from
the rules alone, so its size is bounded whatever the data; items are joined
to it by length and first-cut range with the dimension broadcast.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcut.config import DEFAULT_CONFIG, ModelConfig

LOWEST_CUT = 10
HIGHEST_CUT = 90
STEP = 5
# Range beyond the guideline that is still scored as what-if material.
WHATIF_MARGIN = 15


def cut_cap(m: int) -> int:
    """Deepest next cut allowed after a cut of ``m`` points."""
    if m <= 40:
        return m + 30
    if m <= 50:
        return m + 25
    if m <= 60:
        return m + 20
    if m <= 75:
        return m + 15
    return HIGHEST_CUT


def is_ladder(ladder: Column) -> Column:
    """Whether every later cut lies between the one before and its :func:`cut_cap`."""
    before = lambda i: F.get(ladder, i - 1)
    cap = lambda m: F.when(m <= 40, m + 30).when(m <= 50, m + 25).when(m <= 60, m + 20).when(m <= 75, m + 15).otherwise(HIGHEST_CUT)
    return F.size(F.filter(ladder, lambda cut, i: (i > 0) & ~cut.between(before(i), cap(before(i))))) == 0


@lru_cache(maxsize=None)
def ladder_dimension_rows(max_len: int = 5) -> tuple[tuple[int, ...], ...]:
    """Every ladder of length 1..max_len, ordered by length then cuts."""
    out: list[tuple[int, ...]] = []
    level = [(c,) for c in range(LOWEST_CUT, HIGHEST_CUT + 1, STEP)]
    for _ in range(max_len):
        out.extend(level)
        level = [lad + (n,) for lad in level for n in range(lad[-1], cut_cap(lad[-1]) + 1, STEP)]
    return tuple(sorted(out, key=lambda lad: (len(lad), lad)))


def ladder_dimension(spark: SparkSession, max_len: int = 5) -> DataFrame:
    """(n, first, ladder) for all ladders; a fixed, rule-derived table."""
    rows = [(len(lad), lad[0], list(lad)) for lad in ladder_dimension_rows(max_len)]
    schema = T.StructType(
        [
            T.StructField("n", T.IntegerType(), False),
            T.StructField("first", T.IntegerType(), False),
            T.StructField("ladder", T.ArrayType(T.IntegerType(), False), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def ladder_dimension_counts(spark: SparkSession, max_len: int = 5) -> DataFrame:
    """Number of ladders per (length, first cut); at most 5 x 17 rows."""
    counts: dict[tuple[int, int], int] = {}
    for lad in ladder_dimension_rows(max_len):
        counts[(len(lad), lad[0])] = counts.get((len(lad), lad[0]), 0) + 1
    rows = [(n, f, c) for (n, f), c in sorted(counts.items())]
    return spark.createDataFrame(rows, "n int, first int, ladders bigint")


def _taper(md0: Column) -> Column:
    return (
        F.when(md0 <= 25, 40).when(md0 <= 70, md0 + 10).when(md0 <= 85, md0 + 5).otherwise(90)
    )


RULE_SETS = ("default", "comp1", "comp2")


def rule_bounds(rule: Column) -> tuple[Column, Column]:
    """Lowest and highest first cut that a rule set allows an item with ``md0``."""
    md0 = F.col("md0")
    base = F.greatest(md0, F.lit(20))
    not_clearance = F.coalesce(F.col("clearance_flag_final") == 0, F.lit(False))
    egp = F.coalesce(F.col("egp_flag") == 1, F.lit(False)) & not_clearance
    plain = F.coalesce(F.col("egp_flag") == 0, F.lit(False)) & not_clearance

    comp1_egp_hi = (
        F.when(md0 == 0, 25)
        .when(md0 == 5, 30)
        .when(md0 <= 65, md0 + 25)
        .when(md0 == 70, 90)
        .when(md0 <= 85, md0 + 5)
        .otherwise(90)
    )
    comp2_plain_lo = F.when(md0 <= 25, 20).otherwise(30)
    comp2_plain_hi = F.when(md0 <= 25, 40).when(md0 <= 40, 50).when(md0 == 45, 55).otherwise(60)

    lo = (
        F.when((rule == "comp1") & egp, F.greatest(md0, F.lit(10)))
        .when(rule == "comp1", base)
        .when((rule == "comp2") & egp, F.lit(15))
        .when((rule == "comp2") & plain, comp2_plain_lo)
        .when(rule == "comp2", base)
        .otherwise(base)
    )
    hi = (
        F.when((rule == "comp1") & egp, comp1_egp_hi)
        .when(rule == "comp1", _taper(md0))
        .when((rule == "comp2") & egp, base + 20)
        .when((rule == "comp2") & plain, comp2_plain_hi)
        .when(rule == "comp2", _taper(md0))
        .otherwise(base + 20)
    )
    return lo.cast("int"), hi.cast("int")


def guideline_bounds(items: DataFrame, org_rules: DataFrame) -> DataFrame:
    """Adds ``rule_set``, ``lo`` and ``hi``: the allowed first-cut range.

    ``items`` must carry ``md0``; ``org_rules`` maps an upper-case chain to a
    rule set (``comp1``, ``comp2``); unmapped chains use ``default``.  The rule
    table is a fixed handful of rows, so it is broadcast.
    """
    rules = F.broadcast(
        org_rules.select(F.col("org").alias("_rule_org"), F.col("rule_set").alias("_rule_set"))
    )
    joined = items.join(rules, F.upper(items["org"]) == F.col("_rule_org"), "left")
    rule = F.coalesce(F.col("_rule_set"), F.lit("default"))
    lo, hi = rule_bounds(rule)
    return joined.withColumns({"rule_set": rule, "lo": lo, "hi": hi}).drop("_rule_org", "_rule_set")


def first_cut_range(cfg: ModelConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Scored first cuts: ``[f_lo, f_hi]`` plus the pruned first cut (or NULL)."""
    pruned = F.when(
        F.coalesce(F.col("clearance_flag_final") == 1, F.lit(False)) & (F.col("md0") <= 70),
        F.col("md0") + STEP,
    )
    return {
        "f_lo": F.greatest(F.col("lo") - WHATIF_MARGIN, F.lit(LOWEST_CUT)),
        "f_hi": F.least(F.col("hi") + WHATIF_MARGIN, F.lit(HIGHEST_CUT)),
        "f_pruned": pruned,
    }


def _join_dimension(items: DataFrame, dim: DataFrame) -> DataFrame:
    cond = (
        (F.col("n") == F.col("md_count"))
        & F.col("first").between(F.col("f_lo"), F.col("f_hi"))
        & ~F.coalesce(F.col("first") == F.col("f_pruned"), F.lit(False))
    )
    return items.withColumns(first_cut_range()).join(F.broadcast(dim), cond, "inner")


def enumerate_ladders(bounded_items: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per item and feasible ladder, with ``legit``."""
    return _join_dimension(bounded_items, dim).select(
        "key", "ladder", F.col("first").between(F.col("lo"), F.col("hi")).alias("legit")
    )


def ladder_counts(bounded_items: DataFrame, dim_counts: DataFrame) -> DataFrame:
    """Feasible and legit ladders per item, from the per-first-cut counts."""
    j = _join_dimension(bounded_items, dim_counts)
    legit = F.col("first").between(F.col("lo"), F.col("hi"))
    return j.groupBy("key", "md_count").agg(
        F.sum("ladders").cast("bigint").alias("ladders"),
        F.sum(F.when(legit, F.col("ladders")).otherwise(0)).cast("bigint").alias("legit_ladders"),
    )


def candidate_total(bounded_items: DataFrame, dim_counts: DataFrame) -> DataFrame:
    """One row: how many ladders all items have together."""
    columns = ["md_count", "lo", "hi", "md0", "clearance_flag_final"]
    return _join_dimension(bounded_items.select(*columns), dim_counts).agg(F.sum("ladders"))


def candidate_volume(counts: DataFrame) -> DataFrame:
    """Items, ladders and legit ladders per markdown count."""
    return counts.groupBy("md_count").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("ladders").cast("bigint").alias("ladders"),
        F.sum("legit_ladders").cast("bigint").alias("legit_ladders"),
    )


# The same results stated in DuckDB SQL over the raw tables (views named after them); the tests compare.


def _with_valid_items_sql() -> str:
    from shelfcut.operators.decode import REJECT_REASONS_SQL, _NEWEST_SQL

    return f"""
l AS ({_NEWEST_SQL}),
rej AS ({REJECT_REASONS_SQL}),
v AS (
  SELECT l.*, CAST(5 * ceil(round(100 * disc, 6) / 5) AS INTEGER) AS md0,
         coalesce(o.rule_set, 'default') AS rule_set
  FROM l ANTI JOIN rej USING (key)
  LEFT JOIN org_rules o ON upper(l.org) = o.org),
b AS (
  SELECT *, greatest(md0, 20) AS base,
    coalesce(egp_flag = 1, false) AND coalesce(clearance_flag_final = 0, false) AS egp,
    coalesce(egp_flag = 0, false) AND coalesce(clearance_flag_final = 0, false) AS plain,
    CASE WHEN md0 <= 25 THEN 40 WHEN md0 <= 70 THEN md0 + 10 WHEN md0 <= 85 THEN md0 + 5 ELSE 90 END AS taper
  FROM v),
g AS (
  SELECT *,
    CAST(CASE
      WHEN rule_set = 'comp1' AND egp THEN greatest(md0, 10)
      WHEN rule_set = 'comp2' AND egp THEN 15
      WHEN rule_set = 'comp2' AND plain THEN CASE WHEN md0 <= 25 THEN 20 ELSE 30 END
      ELSE base END AS INTEGER) AS lo,
    CAST(CASE
      WHEN rule_set = 'comp1' AND egp THEN
        CASE WHEN md0 = 0 THEN 25 WHEN md0 = 5 THEN 30 WHEN md0 <= 65 THEN md0 + 25 WHEN md0 = 70 THEN 90
             WHEN md0 <= 85 THEN md0 + 5 ELSE 90 END
      WHEN rule_set = 'comp1' THEN taper
      WHEN rule_set = 'comp2' AND egp THEN base + 20
      WHEN rule_set = 'comp2' AND plain THEN
        CASE WHEN md0 <= 25 THEN 40 WHEN md0 <= 40 THEN 50 WHEN md0 = 45 THEN 55 ELSE 60 END
      WHEN rule_set = 'comp2' THEN taper
      ELSE base + 20 END AS INTEGER) AS hi
  FROM b)"""


GUIDELINE_BOUNDS_SQL = f"""
WITH {_with_valid_items_sql()}
SELECT key, rule_set, md0, lo, hi FROM g
"""

_LADDER_COUNTS_BODY_SQL = f"""
WITH RECURSIVE {_with_valid_items_sql()},
dim(n, first, last) AS (
  SELECT 1, c, c FROM range(10, 95, 5) t(c)
  UNION ALL
  SELECT n + 1, first,
         unnest(range(last, CASE WHEN last <= 40 THEN last + 30 WHEN last <= 50 THEN last + 25
                                 WHEN last <= 60 THEN last + 20 WHEN last <= 75 THEN last + 15 ELSE 90 END + 1, 5))
  FROM dim WHERE n < 5),
dc AS (SELECT n, first, count(*) AS ladders FROM dim GROUP BY n, first),
counts AS (
  SELECT g.key, g.md_count,
         sum(dc.ladders) AS ladders,
         sum(CASE WHEN dc.first BETWEEN g.lo AND g.hi THEN dc.ladders ELSE 0 END) AS legit_ladders
  FROM g JOIN dc ON dc.n = g.md_count
   AND dc.first BETWEEN greatest(g.lo - 15, 10) AND least(g.hi + 15, 90)
   AND NOT (coalesce(g.clearance_flag_final = 1, false) AND g.md0 <= 70 AND dc.first = g.md0 + 5)
  GROUP BY g.key, g.md_count)"""

LADDER_COUNTS_SQL = _LADDER_COUNTS_BODY_SQL + "\nSELECT key, md_count, ladders, legit_ladders FROM counts\n"

CANDIDATE_VOLUME_SQL = _LADDER_COUNTS_BODY_SQL + """
SELECT md_count, count(*) AS items, sum(ladders) AS ladders, sum(legit_ladders) AS legit_ladders
FROM counts GROUP BY md_count
"""

SELLING_WEEKS_SQL = f"""
WITH {_with_valid_items_sql()},
w AS (
  SELECT unnest(range(CAST(right(string_split(md_week, 'M')[2], 2) AS INTEGER),
                      CAST(right(string_split(md_week, 'M')[md_count + 2], 2) AS INTEGER) + 1)) AS week
  FROM g)
SELECT CAST(week AS INTEGER) AS week,
       CAST(CASE WHEN week <= 52 THEN 201600 + week ELSE 201700 + week - 52 END AS INTEGER) AS fiscal_week,
       count(*) AS items
FROM w GROUP BY week
"""
