"""Long (one row per entry) views of the decoded packed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.functions import packed


def decode_calendar(latest: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Start weeks and out week of every key with 1..5 markdowns and a decodable calendar."""
    md_count = F.col("md_count")
    return latest.where(
        md_count.between(1, cfg.max_markdowns) & packed.calendar_is_decodable(F.col("md_week"), md_count)
    ).select(
        "key",
        "md_count",
        packed.calendar_starts(F.col("md_week"), md_count).alias("md_weeks"),
        packed.calendar_out_week(F.col("md_week"), md_count, cfg.missing_week).alias("out_week"),
    )


def decode_depth_factors(latest: DataFrame) -> DataFrame:
    """One row per key and cut 15..90 with its elasticity multiplier."""
    cuts = F.array(*[F.lit(c) for c in packed.DEPTH_CUTS])
    return latest.where(packed.depth_factors_valid(F.col("high_disc_fact"))).select(
        "key",
        F.inline(F.arrays_zip(cuts.alias("cut"), packed.depth_factors(F.col("high_disc_fact")).alias("factor"))),
    ).select("key", F.col("cut").cast("int"), F.col("factor").cast("double"))


def decode_curves(latest: DataFrame) -> DataFrame:
    """One row per key, curve name and curve key; invalid curves give no rows."""
    per_curve = F.array(
        *[F.struct(F.lit(name).alias("curve"), packed.curve(name).alias("entries")) for name in packed.CURVES]
    )
    return (
        latest.select("key", F.inline(per_curve))
        .select("key", "curve", F.explode("entries").alias("e"))
        .select("key", "curve", F.col("e.k").alias("k"), F.col("e.v").alias("v"))
    )


# The same results stated in DuckDB SQL over the raw tables (views named after them); the tests compare.

_NEWEST_SQL = """
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY run_date DESC, loaded_at DESC) AS rn
    FROM plan_history)
  WHERE rn = 1"""

CALENDAR_WEEKS_SQL = f"""
WITH l AS ({_NEWEST_SQL}),
t AS (
  SELECT key, md_count,
    list_transform(string_split(md_week, 'M')[2:],
                   lambda x: CASE WHEN regexp_matches(right(x, 2), '^[0-9]+$') THEN CAST(right(x, 2) AS INTEGER) END) AS weeks
  FROM l WHERE md_count BETWEEN 1 AND 5 AND md_week IS NOT NULL)
SELECT key, md_count, weeks[1:md_count] AS md_weeks, coalesce(weeks[md_count + 1], 1000) AS out_week
FROM t
WHERE len(weeks) >= md_count AND list_count(weeks[1:md_count + 1]) = len(weeks[1:md_count + 1])
"""

DEPTH_FACTORS_SQL = f"""
WITH l AS ({_NEWEST_SQL}),
t AS (
  SELECT key,
    list_transform(CASE WHEN high_disc_fact IS NULL THEN [] ELSE string_split(high_disc_fact, 'hd')[2:17] END,
                   lambda x: TRY_CAST(right(x, 4) AS DOUBLE)) AS f
  FROM l),
ok AS (SELECT key, f FROM t WHERE list_count(f) = len(f))
SELECT key, CAST(10 + 5 * i AS INTEGER) AS cut, coalesce(f[i], 1.0) AS factor
FROM ok, range(1, 17) r(i)
"""

_CURVE_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT key, '{name}' AS curve, {column} AS s, '{marker}' AS m, '{sep}' AS sep, '{kind}' AS kind FROM l"
    for name, (column, marker, sep, kind, _) in packed.CURVES.items()
)

_CURVE_TOKENS_SQL = f"""
c AS ({_CURVE_SOURCES_SQL}),
t AS (
  SELECT key, curve, kind, sep, string_split(coalesce(s, ''), m)[2:] AS toks FROM c),
e AS (
  SELECT key, curve, kind, u.tok AS tok, u.pos AS pos,
         split_part(u.tok, sep, 1) AS k_text,
         CASE WHEN len(string_split(u.tok, sep)) >= 2 THEN string_split(u.tok, sep)[2] END AS v_text
  FROM t, unnest(list_transform(toks, lambda x, i: {{'tok': x, 'pos': i}})) AS w(u)),
p AS (
  SELECT key, curve, pos,
    CASE WHEN kind = 'int' THEN
           CASE WHEN regexp_matches(k_text, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim(k_text) AS INTEGER) END
         ELSE TRY_CAST(round(TRY_CAST(k_text AS DOUBLE) * 10) AS INTEGER) END AS k,
    TRY_CAST(v_text AS DOUBLE) AS v
  FROM e),
bad AS (SELECT DISTINCT key, curve FROM p WHERE k IS NULL OR v IS NULL)"""

CURVE_ENTRIES_SQL = f"""
WITH l AS ({_NEWEST_SQL}),
{_CURVE_TOKENS_SQL},
good AS (SELECT * FROM p ANTI JOIN bad USING (key, curve))
SELECT key, curve, k, arg_max(v, pos) AS v FROM good GROUP BY key, curve, k
"""

_NUMBERS_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in (
    "reg_price", "disc", "on_hand", "predicted_sale", "initial_pe", "seasonality", "ptd_ratio", "sub", "sal_value"))

REJECT_REASONS_SQL = f"""
WITH l AS ({_NEWEST_SQL}),
{_CURVE_TOKENS_SQL},
zero_lift AS (SELECT DISTINCT key FROM p WHERE curve = 'lift' AND v = 0),
hd AS (
  SELECT key,
    list_transform(CASE WHEN high_disc_fact IS NULL THEN [] ELSE string_split(high_disc_fact, 'hd')[2:17] END,
                   lambda x: TRY_CAST(right(x, 4) AS DOUBLE)) AS f
  FROM l),
cal AS (
  SELECT key,
    list_transform(CASE WHEN md_week IS NULL THEN [] ELSE string_split(md_week, 'M')[2:] END,
                   lambda x: CASE WHEN regexp_matches(right(x, 2), '^[0-9]+$') THEN CAST(right(x, 2) AS INTEGER) END) AS w
  FROM l),
r AS (
  SELECT l.key, l.run_date, CASE
    WHEN md_count IS NULL OR md_count < 1 OR md_count > 5 THEN 'md_count'
    WHEN {_NUMBERS_NULL_SQL} THEN 'null_number'
    WHEN disc < 0 OR disc >= 1 THEN 'disc'
    WHEN md_week IS NULL OR len(w) < md_count + 1 OR list_count(w[1:md_count + 1]) < md_count + 1
         OR len(list_filter(range(2, md_count + 1), lambda i: w[i] <= w[i - 1])) > 0
         OR w[md_count + 1] < w[md_count] THEN 'calendar'
    WHEN l.key IN (SELECT key FROM bad) OR l.key IN (SELECT key FROM zero_lift)
         OR list_count(hd.f) < len(hd.f) THEN 'curve'
    WHEN 5 * ceil(round(100 * disc, 6) / 5) > 90 THEN 'no_ladder' END AS reason
  FROM l JOIN cal USING (key) JOIN hd USING (key))
SELECT key, run_date, reason FROM r WHERE reason IS NOT NULL
"""
