"""Input preparation: newest snapshot per item, scrubbing, gating, validation.

The history holds one row per item-in-store ``key`` and weekly ``run_date``,
with late landings, exact repeats and ties.  Everything downstream works on
the newest row per key; ``decoded_items`` adds the decoded calendar and curves
and the first reason an item cannot be optimised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.functions import packed
from shelfcut.functions.rounding import md0 as md0_of
from shelfcut.schema import REQUIRED_NUMBERS


def row_fingerprint(df: DataFrame) -> Column:
    """Hash of a whole row; orders rows that tie on every sort column."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def newest_first(*partition: str):
    return Window.partitionBy(*partition).orderBy(F.col("run_date").desc(), F.col("loaded_at").desc())


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Newest row per key: newest run_date, then latest loaded_at (remaining ties: any one).

    A ``row_number() == 1`` filter lets Spark cut each key to one row on the
    map side (WindowGroupLimit) before the shuffle on key.  Ordering only on
    the two time columns keeps column pruning intact: a query that needs a
    few columns reads only those (plus the key and the times).
    """
    cols = history.columns
    ranked = history.withColumn("_rn", F.row_number().over(newest_first("key")))
    return ranked.where(F.col("_rn") == 1).select(*cols)


def scrub_delimiters(df: DataFrame) -> DataFrame:
    """Replace every comma in every string column by a hyphen."""
    return df.select(
        *[
            F.translate(F.col(f.name), ",", "-").alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def run_gate(history: DataFrame, max_markdowns: int = DEFAULT_CONFIG.max_markdowns) -> DataFrame:
    """One row: rows with md_count below max+1 (NULL not counted) and whether to run."""
    return history.agg(
        F.count(F.when(F.col("md_count") <= max_markdowns, 1)).alias("eligible_rows")
    ).select("eligible_rows", (F.col("eligible_rows") > 0).alias("run"))


def normalize_items(latest: DataFrame, max_markdowns: int = DEFAULT_CONFIG.max_markdowns) -> DataFrame:
    """Rows with at most ``max_markdowns`` cuts; org upper-cased; missing buy and cost defaulted."""
    return latest.where(F.col("md_count") <= max_markdowns).select(
        "key",
        "run_date",
        F.upper("org").alias("org"),
        "md_count",
        "reg_price",
        "disc",
        F.coalesce(F.col("cost"), F.col("reg_price") * 0.25).alias("cost"),
        F.coalesce(F.col("initial_buy"), F.lit(0.0)).alias("initial_buy"),
        "on_hand",
    )


def split_item_key(keys: DataFrame) -> DataFrame:
    """Six integer hierarchy parts of ``business-division-line-class-item-store`` keys."""
    parts = F.split(F.col("key"), "-", -1)

    def part(i: int, t: str) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast(t)

    return keys.select(
        "key",
        part(1, "int").alias("business"),
        part(2, "int").alias("division"),
        part(3, "int").alias("line"),
        part(4, "int").alias("class_code"),
        part(5, "bigint").alias("item"),
        part(6, "int").alias("store"),
    )


_DECODED = ["_cal", "_hd"] + [f"_e_{n}" for n in packed.CURVES]


def decode_packed(df: DataFrame) -> DataFrame:
    """Adds the parsed (not yet validated) packed columns, each decoded once."""
    cols = {
        "_cal": packed.calendar_weeks(F.col("md_week")),
        "_hd": packed.depth_factor_values(F.col("high_disc_fact")),
    }
    for name, (column, marker, sep, kind, _) in packed.CURVES.items():
        cols[f"_e_{name}"] = packed.curve_entries(F.col(column), marker, sep, kind)
    # Columns of an inlined list are not worked out again by the checks that use them.
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in cols.items()]))))


def _entries_ok(entries: Column) -> Column:
    return ~F.exists(entries, lambda e: e["k"].isNull() | e["v"].isNull())


def _calendar_ok(cfg: ModelConfig) -> Column:
    weeks = F.col("_cal")
    md_count = F.col("md_count")
    starts = F.slice(weeks, 1, md_count)
    out = F.try_element_at(weeks, md_count + 1)
    increasing = F.forall(
        F.sequence(F.lit(1), md_count),
        lambda i: (i == 1) | (F.element_at(starts, i) > F.element_at(starts, i - 1)),
    )
    return (
        F.col("md_week").isNotNull()
        & (F.size(weeks) >= md_count + 1)
        & ~F.exists(F.slice(weeks, 1, md_count + 1), lambda w: w.isNull())
        & increasing
        & (out >= F.element_at(starts, md_count))
    )


def decoded_reason(cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    """First reason a row with :func:`decode_packed` columns cannot be optimised, NULL when it can."""
    md_count = F.col("md_count")
    any_null = F.lit(False)
    for c in REQUIRED_NUMBERS:
        any_null = any_null | F.col(c).isNull()
    curves_ok = ~F.exists("_hd", lambda v: v.isNull())
    for name in packed.CURVES:
        curves_ok = curves_ok & _entries_ok(F.col(f"_e_{name}"))
    zero_lift = F.exists("_e_lift", lambda e: e["v"] == 0)
    return (
        F.when(md_count.isNull() | (md_count < 1) | (md_count > cfg.max_markdowns), F.lit("md_count"))
        .when(any_null, F.lit("null_number"))
        .when((F.col("disc") < 0) | (F.col("disc") >= 1), F.lit("disc"))
        .when(~_calendar_ok(cfg), F.lit("calendar"))
        .when(~curves_ok | zero_lift, F.lit("curve"))
        .when(md0_of(F.col("disc")) > 90, F.lit("no_ladder"))
    )


def with_reject_reason(df: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds ``reason`` (NULL for rows that can be optimised) plus the decoded columns."""
    return decode_packed(df).withColumn("reason", decoded_reason(cfg))


def item_rejects(latest: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest snapshots that cannot be optimised, with the first failing reason."""
    return (
        with_reject_reason(latest, cfg).select("key", "run_date", "reason")
        .where(F.col("reason").isNotNull())
    )


def valid_items(latest: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Latest snapshots that pass every check, with decoded calendar and curves.

    Added columns: ``org_uc``, ``md0``, ``starts`` (array of start weeks),
    ``out_week``, ``depth_factors`` (16 multipliers for cuts 15..90), and the
    decoded curves ``holiday``, ``breakage``, ``lift``, ``share``, ``percent``
    as array<struct<k, v>> (last of repeated keys kept).
    """
    checked = with_reject_reason(latest, cfg).where(F.col("reason").isNull())
    md_count = F.col("md_count")
    factors = F.transform(
        F.sequence(F.lit(1), F.lit(len(packed.DEPTH_CUTS))),
        lambda i: F.coalesce(F.try_element_at("_hd", i), F.lit(1.0)),
    )
    return checked.select(
        *latest.columns,
        F.upper("org").alias("org_uc"),
        md0_of(F.col("disc")).alias("md0"),
        F.slice("_cal", 1, md_count).alias("starts"),
        F.element_at("_cal", md_count + 1).alias("out_week"),
        factors.alias("depth_factors"),
        *[packed.last_per_key(F.col(f"_e_{n}")).alias(n) for n in packed.CURVES],
    )


# The same results stated in DuckDB SQL over the raw tables (views named after them); the tests compare.

ELIGIBLE_ROWS_SQL = """
SELECT count(*) FILTER (WHERE md_count < 6) AS eligible_rows,
       count(*) FILTER (WHERE md_count < 6) > 0 AS run
FROM plan_history
"""

KEY_PARTS_SQL = """
WITH k AS (SELECT DISTINCT key FROM plan_history)
SELECT key,
  CASE WHEN regexp_matches(split_part(key, '-', 1), '^[0-9]+$') THEN CAST(split_part(key, '-', 1) AS INTEGER) END AS business,
  CASE WHEN regexp_matches(split_part(key, '-', 2), '^[0-9]+$') THEN CAST(split_part(key, '-', 2) AS INTEGER) END AS division,
  CASE WHEN regexp_matches(split_part(key, '-', 3), '^[0-9]+$') THEN CAST(split_part(key, '-', 3) AS INTEGER) END AS line,
  CASE WHEN regexp_matches(split_part(key, '-', 4), '^[0-9]+$') THEN CAST(split_part(key, '-', 4) AS INTEGER) END AS class_code,
  CASE WHEN regexp_matches(split_part(key, '-', 5), '^[0-9]+$') THEN CAST(split_part(key, '-', 5) AS BIGINT) END AS item,
  CASE WHEN regexp_matches(split_part(key, '-', 6), '^[0-9]+$') THEN CAST(split_part(key, '-', 6) AS INTEGER) END AS store
FROM k
"""

SCRUBBED_HISTORY_SQL = """
SELECT replace(key, ',', '-') AS key, run_date, loaded_at, replace(org, ',', '-') AS org,
  h1, h2, h3, h4, h5, store,
  replace(h1_desc, ',', '-') AS h1_desc, replace(h2_desc, ',', '-') AS h2_desc,
  replace(h3_desc, ',', '-') AS h3_desc, replace(h4_desc, ',', '-') AS h4_desc,
  replace(plan_name, ',', '-') AS plan_name, replace(store_grp, ',', '-') AS store_grp,
  replace(season_cd, ',', '-') AS season_cd,
  reg_price, disc, cost, on_hand, initial_buy, predicted_sale, std_revenue, initial_pe, seasonality,
  ptd_ratio, sub, sal_value, clearance_flag_final, egp_flag, md_count,
  replace(md_week, ',', '-') AS md_week, replace(high_disc_fact, ',', '-') AS high_disc_fact,
  replace(h_dow_fac, ',', '-') AS h_dow_fac, replace(oh_breakage, ',', '-') AS oh_breakage,
  replace(fwk_extra_percent_off, ',', '-') AS fwk_extra_percent_off,
  replace(fwk_extra_pc_off_adj, ',', '-') AS fwk_extra_pc_off_adj,
  replace(fwk_extra_pc_off, ',', '-') AS fwk_extra_pc_off,
  sign_factor, circular, wow_decline
FROM plan_history
"""

NEWEST_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY run_date DESC, loaded_at DESC) AS rn
  FROM plan_history)
WHERE rn = 1
"""

NORMALIZED_ITEMS_SQL = f"""
WITH l AS ({NEWEST_SNAPSHOT_SQL})
SELECT key, run_date, upper(org) AS org, md_count, reg_price, disc,
       coalesce(cost, reg_price * 0.25) AS cost, coalesce(initial_buy, 0.0) AS initial_buy, on_hand
FROM l WHERE md_count <= 5
"""

MERGED_ITEMS_SQL = f"""
WITH l AS ({NEWEST_SNAPSHOT_SQL}),
s AS (SELECT key, min(run_date) AS first_run_date, count(DISTINCT run_date) AS snapshots
      FROM plan_history GROUP BY key)
SELECT l.*, s.first_run_date, s.snapshots FROM l JOIN s USING (key)
"""

SCRUBBED_NEWEST_SQL = SCRUBBED_HISTORY_SQL.replace("FROM plan_history", f"FROM ({NEWEST_SNAPSHOT_SQL})")
