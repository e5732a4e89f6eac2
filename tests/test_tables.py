"""Checks over the shared test tables (folder from TEST_DATA_DIR)."""

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcut.operators import decode, forecasts, ladders, snapshot, whatif
from shelfcut.streaming import history as streaming
from shelfcut.plans import jobs, planning

ORACLES = {
    "run_gate": (snapshot.ELIGIBLE_ROWS_SQL, jobs.run_gate, []),
    "split_item_key": (snapshot.KEY_PARTS_SQL, jobs.split_item_key, ["key"]),
    "scrub_delimiters": (snapshot.SCRUBBED_HISTORY_SQL, jobs.scrub_delimiters, None),
    "latest_snapshot": (snapshot.NEWEST_SNAPSHOT_SQL, jobs.latest_snapshot, ["key"]),
    "normalize_items": (snapshot.NORMALIZED_ITEMS_SQL, jobs.normalize_items, ["key"]),
    "snapshot_upsert": (snapshot.MERGED_ITEMS_SQL, jobs.snapshot_upsert, ["key"]),
    "decode_calendar": (decode.CALENDAR_WEEKS_SQL, jobs.decode_calendar, ["key"]),
    "decode_depth_factors": (decode.DEPTH_FACTORS_SQL, jobs.decode_depth_factors, ["key", "cut"]),
    "decode_curves": (decode.CURVE_ENTRIES_SQL, jobs.decode_curves, ["key", "curve", "k"]),
    "item_rejects": (decode.REJECT_REASONS_SQL, jobs.item_rejects, ["key"]),
    "guideline_bounds": (ladders.GUIDELINE_BOUNDS_SQL, jobs.guideline_bounds, ["key"]),
    "ladder_counts": (ladders.LADDER_COUNTS_SQL, jobs.ladder_counts, ["key"]),
    "candidate_volume": (ladders.CANDIDATE_VOLUME_SQL, jobs.candidate_volume, ["md_count"]),
    "fiscal_weeks": (ladders.SELLING_WEEKS_SQL, jobs.fiscal_weeks, ["week"]),
    "scenario_grid": (whatif.SCENARIO_GRID_SQL, jobs.scenario_grid, ["key", "scenario", "depth"]),
    "snapshot_export": (snapshot.SCRUBBED_NEWEST_SQL, jobs.snapshot_export, ["key"]),
    "stream_latest_snapshot": (snapshot.NEWEST_SNAPSHOT_SQL, jobs.stream_latest_snapshot, ["key"]),
    "stream_run_gate": (streaming.RUN_DATE_COUNTS_SQL, jobs.stream_run_gate, ["run_date"]),
    "forecast_accuracy": (forecasts.FORECAST_ACCURACY_SQL, planning.forecast_accuracy, ["org", "h2"]),
}


def duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("plan_history", "org_rules", "pad_current"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def normal(v):
    if hasattr(v, "tolist") and not isinstance(v, (int, float)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(normal(x) for x in v)
    if v is None or (not isinstance(v, (list, tuple, str)) and pd.isna(v)):
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return normal(v.item())
    if hasattr(v, "isoformat"):
        text = str(v)[:19]
        return text[:10] if text.endswith(" 00:00:00") else text
    return v


def comparable(rows, cols):
    return sorted((tuple(normal(r[c]) for c in cols) for r in rows), key=repr)


def close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def keyed(rows, keys, cols):
    out = {}
    for r in rows:
        k = tuple(normal(r[c]) for c in keys)
        assert k not in out, k
        out[k] = tuple(normal(r[c]) if not isinstance(r[c], float) else r[c] for c in cols)
    return out


def test_latest_snapshot_laws(spark, medium):
    hist = jobs.common.history(spark, medium)
    latest = jobs.latest_snapshot(spark, medium)
    assert latest.count() == hist.select("key").distinct().count() == latest.select("key").distinct().count()
    newest = hist.groupBy("key").agg(F.max("run_date").alias("m"))
    assert latest.join(newest, "key").where(F.col("run_date") != F.col("m")).count() == 0


def test_rollup_all_rows_sum_children(spark, medium):
    r = jobs.hierarchy_rollup(spark, medium)
    leaf = r.where(~F.col("plan_name").eqNullSafe("ALL") & ~F.col("store_grp").eqNullSafe("ALL"))
    top = r.where(F.col("h1").eqNullSafe("ALL") & F.col("store_grp").eqNullSafe("ALL"))
    a = {(x.org, x.season_cd): x.items for x in top.collect()}
    b = {(x.org, x.season_cd): x.s for x in leaf.groupBy("org", "season_cd").agg(F.sum("items").alias("s")).collect()}
    assert a == b
    assert r.groupBy("org", "season_cd", "h1", "h2", "h3", "h4", "plan_name", "store_grp").count().where(
        "count > 1").count() == 0


def test_ladder_counts_match_enumeration(spark, small):
    counts = jobs.ladder_counts(spark, small).agg(F.sum("ladders"), F.sum("legit_ladders")).first()
    lad = jobs.enumerate_ladders(spark, small)
    assert lad.count() == counts[0]
    assert lad.where("legit").count() == counts[1]


def test_scoring_agrees_with_projection(spark, small):
    scored = jobs.optimal_ladder(spark, small)
    proj = jobs.season_totals(spark, small)
    j = scored.join(proj, ["key", "ladder"]).select("net_rev", "final_net").collect()
    assert len(j) == scored.count()
    assert all(abs(r.net_rev - r.final_net) <= 1e-9 * max(1.0, abs(r.final_net)) for r in j)


def test_units_and_stock_balance(spark, small):
    weeks = jobs.project_weeks(spark, small)
    first = weeks.groupBy("key", "ladder").agg(
        F.sum("units").alias("u"), F.min_by("closing", "week").alias("c0"), F.max_by("closing", "week").alias("cn"),
        F.min_by("units", "week").alias("u0"))
    bad = first.where(F.abs(F.col("c0") + F.col("u0") - F.col("cn") - F.col("u")) > 1e-6)
    assert bad.count() == 0


def test_whatif_has_nineteen_slots(spark, small):
    w = jobs.scenario_completion(spark, small)
    per_key = w.groupBy("key").count()
    assert per_key.where("count != 19").count() == 0
    assert w.where("scenario = 0").where("is_imputed").count() == 0


def test_streaming_matches_batch(spark, medium):
    streamed = jobs.stream_latest_snapshot(spark, medium).select("key", "run_date", "loaded_at")
    batch = jobs.latest_snapshot(spark, medium).select("key", "run_date", "loaded_at")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    gate = jobs.stream_run_gate(spark, medium)
    hist = jobs.common.history(spark, medium)
    expected = hist.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count(F.when(F.col("md_count") < 6, 1)).alias("eligible_rows"))
    assert gate.exceptAll(expected.select(*gate.columns)).count() == 0


def test_optimal_depth_mix_matches_its_parts(spark, small):
    mix = jobs.optimal_depth_mix(spark, small).toPandas()
    best = jobs.optimal_ladder(spark, small).toPandas()
    bounds = jobs.guideline_bounds(spark, small).toPandas()
    items = jobs.latest_snapshot(spark, small).select("key", "org", "h2").toPandas()
    j = best.merge(bounds, on="key").merge(items, on="key")
    j["org"] = j["org"].str.upper()
    j["step"] = j["ladder"].map(lambda lad: lad[0]) - j["md0"]
    exp = j.groupby(["org", "h2", "step"], dropna=False).agg(items=("key", "size"), net_rev=("net_rev", "sum"))
    assert int(mix["items"].sum()) == len(best) == int(exp["items"].sum())
    assert abs(float(mix["net_rev"].sum()) - float(exp["net_rev"].sum())) < 1e-6 * max(1.0, float(exp["net_rev"].sum()))


def test_plan_outlook_covers_optimised_items(spark, small):
    out = jobs.plan_sellthrough_outlook(spark, small)
    assert out.agg(F.sum("items")).first()[0] == jobs.optimal_ladder(spark, small).count()
    bad = out.where(F.col("projected_sell_through") < F.col("current_sell_through") - 1e-9)
    assert bad.count() == 0


@pytest.fixture(scope="session")
def odd(data_root):
    # The odd tables sit beside the scale folders: nulls, repeated rows and repeated keys.
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return path


@pytest.mark.parametrize("name", ["item_rejects", "optimal_ladder", "scenario_completion", "current_report",
                                  "markdown_report", "promo_load", "changed_items"])
def test_odd_rows_do_not_break_jobs(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() >= 0


def test_odd_rows_keep_nineteen_slots(spark, odd):
    w = jobs.scenario_completion(spark, odd)
    assert w.groupBy("key").count().where("count != 19").count() == 0
    assert w.select("key").distinct().count() == jobs.optimal_ladder(spark, odd).count()


def test_work_batches_are_addressable_partitions(spark, small):
    from shelfcut.session import stage_path

    batches = jobs.work_batches(spark, small)
    path = stage_path(spark, "work_batches")
    one = batches.select("tier", "batch").distinct().orderBy("tier", "batch").first()
    part = spark.read.parquet(f"{path}/tier={one.tier}/batch={one.batch}")
    assert part.count() == batches.where((F.col("tier") == one.tier) & (F.col("batch") == one.batch)).count()
