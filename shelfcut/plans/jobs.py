"""Runnable jobs.  Each takes a SparkSession and the folder holding the input
tables (``plan_history``, ``org_rules``, ``snapshot_lines``, ``pad_*`` as
Parquet) and returns a DataFrame.  Jobs that must leave a table behind (stage
tables, feeds, exports) write it under the storage root (see
:mod:`shelfcut.session`) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.operators import (batches, decode, dimensions, elasticity, ladders, profiling, projection,
                                reports, rollups, scenarios, scoring, selection, slot_sums, snapshot, studies, upsert, whatif)
from shelfcut.plans import common
from shelfcut.schema import HISTORY_SCHEMA
from shelfcut.session import lasting_path, run_path, stage_path
from shelfcut.sources import tables
from shelfcut.streaming import history as streaming

CFG = DEFAULT_CONFIG


# ---------------------------------------------------------------- input preparation

def run_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows eligible for optimisation and whether tonight's run has work."""
    return snapshot.run_gate(common.history(spark, tables_dir), CFG.max_markdowns)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest snapshot row of every item-in-store key."""
    return common.latest(spark, tables_dir)


def scrub_delimiters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row with commas in text columns turned into hyphens."""
    return snapshot.scrub_delimiters(common.history(spark, tables_dir))


def normalize_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest rows ready for optimisation: at most five cuts, defaults filled."""
    return snapshot.normalize_items(common.latest(spark, tables_dir), CFG.max_markdowns)


def split_item_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six hierarchy parts of every distinct key."""
    return snapshot.split_item_key(common.history(spark, tables_dir).select("key").distinct())


def decode_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_calendar(common.latest(spark, tables_dir), CFG)


def decode_depth_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_depth_factors(common.latest(spark, tables_dir))


def decode_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_curves(common.latest(spark, tables_dir))


def item_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest items that cannot be optimised, with the first reason, kept as a side table."""
    rejects = snapshot.item_rejects(common.latest(spark, tables_dir), CFG)
    path = stage_path(spark, "item_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def work_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole items by work tier and batch, each a partition of its own."""
    path = stage_path(spark, "work_batches")
    batches.assign_work_tiers(common.latest(spark, tables_dir), CFG).write.mode("overwrite").partitionBy("tier", "batch").parquet(path)
    return spark.read.parquet(path).select("key", "md_count", "tier", F.col("batch").cast("bigint"))


# ---------------------------------------------------------------- ladders

def guideline_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.bounded_items(spark, tables_dir, CFG).select("key", "rule_set", "md0", "lo", "hi")


def enumerate_ladders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladders.enumerate_ladders(common.bounded_items(spark, tables_dir, CFG), ladders.ladder_dimension(spark))


def ladder_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladders.ladder_counts(common.bounded_items(spark, tables_dir, CFG), ladders.ladder_dimension_counts(spark))


def candidate_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ladders.candidate_volume(ladder_counts(spark, tables_dir))


def item_week_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.item_week_factors(common.valid_items(spark, tables_dir, CFG), CFG)


def fiscal_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every selling week of valid items with its fiscal label and item count."""
    items = common.valid_items(spark, tables_dir, CFG)
    weeks = items.select(F.explode(F.sequence(F.element_at("starts", 1), F.col("out_week"))).alias("week"))
    return weeks.groupBy("week").agg(F.count(F.lit(1)).alias("items")).select(
        F.col("week").cast("int"), reports.fiscal_week(F.col("week"), CFG).cast("int").alias("fiscal_week"), "items"
    )


# ---------------------------------------------------------------- scoring and scenarios

def score_ladders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final and peak net revenue of every feasible ladder of every valid item."""
    return scoring.score_ladders(_scoring_items(spark, tables_dir), CFG)


def _scoring_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.saved(spark, scoring.kernel_inputs(common.bounded_items(spark, tables_dir, CFG), CFG), "scoring_items")


def _tagged(spark: SparkSession, tables_dir: str, chosen: bool = True) -> DataFrame:
    return selection.tagged_ladders(_scoring_items(spark, tables_dir), CFG, chosen)


def optimal_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best legit ladder of every valid item and its final net revenue."""
    return studies.optimal_ladders(_scoring_items(spark, tables_dir), CFG)


def ladder_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tagged(spark, tables_dir, chosen=False).select("key", "ladder", "opt", "depths", "depth", "legit", "net_rev")


def scenario_first_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tagged(spark, tables_dir).where("scenario1").select("key", "ladder", "opt", "depth", "net_rev")


def scenario_parallel_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tagged(spark, tables_dir).where("parallel").select("key", "ladder", "opt", "depth", "net_rev")


def scenario_partial_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tagged(spark, tables_dir).where("partial").select("key", "ladder", "opt", "depth", "net_rev")


def scenario_reoptimized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tagged(spark, tables_dir).where("scenario3").select("key", "ladder", "opt", "depth", "legit", "net_rev")


def ladder_optimisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score, pick the optimum and tag every ladder near it; overwrite the stage table."""
    tagged = _tagged(spark, tables_dir, chosen=False).drop("parallel", "partial")
    path = stage_path(spark, "tagged_ladders")
    tagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def selected_ladders(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = common.saved_items(spark, tables_dir, CFG)
    sel = selection.tagged_ladders(scoring.kernel_inputs(b, CFG), CFG).drop("parallel", "partial")
    return sel.join(b.drop("md_count"), "key")


def _standin_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.bounded_items(spark, tables_dir, CFG).withColumn("opt", scenarios.standin_optimum(F.col("lo")))


def scenario_shift_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenario 1 and 2 tags around a rule-made optimum (no scoring needed)."""
    return scenarios.standin_shift_flags(_standin_items(spark, tables_dir), CFG)


def scenario_slots_standin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optimum, first-cut and shift slots filled around a rule-made optimum."""
    return scenarios.standin_slots(_standin_items(spark, tables_dir), CFG)


# ---------------------------------------------------------------- projection and what-if

def projected_weeks(spark: SparkSession, tables_dir: str, cfg: ModelConfig = CFG) -> DataFrame:
    """Weekly rows of the optimum and of every what-if ladder."""
    ladders_with_weeks = selection.project_ladders(common.projection_items(spark, tables_dir, cfg), ["key", "ladder"], cfg)
    return ladders_with_weeks.select("key", "ladder", F.inline("weeks"))


def projected_ladders(spark: SparkSession, tables_dir: str, carry: list[str] = projection.CARRY, with_weeks: bool = False) -> DataFrame:
    return projection.summarise_items(common.projection_items(spark, tables_dir), CFG, carry, with_weeks)


def project_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue, margin, cmd, units, stock, margin rate and cost of selected ladders."""
    return projected_weeks(spark, tables_dir).select(
        "key", "ladder", "week", "stage", "cut", "revenue", "margin", "cmd", "units", "closing",
        "margin_rate", "cost_of_sales", "net",
    )


def stage_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projection.stage_metrics(projected_ladders(spark, tables_dir, []), ["key", "ladder"])


def pad_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return projection.pad_stages(projected_ladders(spark, tables_dir, []), ["key", "ladder"])


def season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = projected_ladders(spark, tables_dir, [])
    return s.select("key", "ladder", "final_net", "peak_net", "final_oh", "salvage", "tot_cost", "tot_margin",
                    "gma_final")


def whatif_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected ladders, appended batch by batch to a table that lasts; finished batches are not done again."""
    from shelfcut.plans import nightly

    history, rules = common.history(spark, tables_dir), tables.read_org_rules(spark, tables_dir)
    root = stage_path(spark, "whatif_projection", nightly.run_identity(history, rules, CFG))
    work = nightly.write_batches(spark, snapshot.latest_snapshot(history), root, CFG)
    return nightly.project_batches(spark, work, rules, root, CFG)


FIGURES = ["ladder", "md_count", "legit", "final_net", "peak_net", "final_oh", "salvage", "tot_cost", "tot_margin",
           "gma_final", "tot_units", "tot_cmd", "stages", "weeks", "ib", "cost", "sal_value", "reg_price", "disc",
           "item_org", "item_plan_name", "item_store_grp", "item_season_cd", "item_h1", "item_h2", "item_h3",
           "item_h4"]


def scenario_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.scenario_grid(common.valid_items(spark, tables_dir, CFG), CFG)


def whatif_table(spark: SparkSession, tables_dir: str, cfg: ModelConfig = CFG, with_weeks: bool = True) -> DataFrame:
    """19 filled slots per item with their projected figures."""
    summary = projection.summarise_items(common.projection_items(spark, tables_dir, cfg), cfg, with_weeks=with_weeks)
    grid = whatif.scenario_grid(common.valid_items(spark, tables_dir, cfg), cfg)
    matched = whatif.match_scenarios(summary)
    return whatif.impute_scenarios(grid, matched, FIGURES if with_weeks else [c for c in FIGURES if c != "weeks"])


def match_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = projected_ladders(spark, tables_dir)
    return whatif.match_scenarios(summary).select(
        "key", "scenario", "depth", "ladder", "scenario1", "scenario2", "scenario3", "peak_net", "final_net")


def impute_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif_table(spark, tables_dir, with_weeks=False).select(
        "key", "scenario", "depth", "scenario_type", "scenario_id", "slot", "is_imputed", "ladder", "peak_net",
        "final_net", "gma_final")


def scenario_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif_table(spark, tables_dir, with_weeks=False)


def report_rows(rows: DataFrame) -> DataFrame:
    """Projected rows with the report columns: upper-case chain, lower-case store group."""
    return rows.select(
        "*",
        F.upper("item_org").alias("org"), F.col("item_season_cd").alias("season_cd"),
        F.col("item_h1").alias("h1"), F.col("item_h2").alias("h2"), F.col("item_h3").alias("h3"),
        F.col("item_h4").alias("h4"), F.col("item_plan_name").alias("plan_name"),
        F.lower("item_store_grp").alias("store_grp"),
    )


WEEK_IDS = ["key", "scenario", "depth", "org", "season_cd", "h1", "h2", "h3", "h4", "plan_name", "store_grp", "ib"]


def explode_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return whatif.explode_weeks(report_rows(whatif_table(spark, tables_dir)), WEEK_IDS)


def week_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_weeks(spark, tables_dir).select(
        "key", "plan_name", "scenario", "depth", "store_grp", "org", "season_cd", "ib", "week", "revenue", "margin",
        "cmd", "closing", "margin_rate", "cost_of_sales", "units")


# ---------------------------------------------------------------- dimensions and rollups

def hierarchy_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.hierarchy_dimensions(common.latest(spark, tables_dir))


def class_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.class_descriptions(common.latest(spark, tables_dir))


def description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.description_conflicts(common.history(spark, tables_dir))


def hierarchy_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.hierarchy_labels(common.latest(spark, tables_dir), CFG)


def plan_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.plan_cadence(common.valid_items(spark, tables_dir, CFG))


def hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.stock_rollup(rollups.current_rows(common.latest(spark, tables_dir)))


def current_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.current_metrics(rollups.current_rows(common.latest(spark, tables_dir)))


def pad_missing_orgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pad_missing_orgs(common.latest(spark, tables_dir), tables.read_placeholders(spark, tables_dir,
                                                                                              "current"), CFG)


def current_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-position feed, written as a new table for this run."""
    latest = common.latest(spark, tables_dir)
    rep = reports.current_report(latest, snapshot.valid_items(latest, CFG),
                                 tables.read_placeholders(spark, tables_dir, "current"), CFG)
    path = run_path(spark, "current_report")
    rep.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.saved_parts(spark, common.bounded_items(spark, tables_dir, CFG), CFG)


def weekly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.weekly_ratios(slot_sums.weekly_sums(_parts(spark, tables_dir), CFG))


def _saved_latest(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Newest rows and the parts of valid items, each worked out once for a whole report."""
    latest = common.saved(spark, common.latest(spark, tables_dir), "latest")
    items = ladders.guideline_bounds(snapshot.valid_items(latest, CFG), tables.read_org_rules(spark, tables_dir))
    return latest, common.saved_parts(spark, items, CFG)


def weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest, parts = _saved_latest(spark, tables_dir)
    return reports.weekly_feed(rollups.weekly_ratios(slot_sums.weekly_sums(parts, CFG)), latest,
                               tables.read_placeholders(spark, tables_dir, "weekly"), CFG)


def markdown_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.markdown_ratios(slot_sums.markdown_sums(_parts(spark, tables_dir), cfg=CFG))


def unpivot_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.unpivot_stages(markdown_metrics(spark, tables_dir), [*rollups.MARKDOWN_FIXED, *rollups.ROLLABLE])


def markdown_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest, parts = _saved_latest(spark, tables_dir)
    sums = slot_sums.markdown_sums(parts, reports.reported_net(CFG), CFG)
    return reports.markdown_feed(rollups.markdown_ratios(sums), latest, tables.read_placeholders(spark, tables_dir, "markdown"), CFG)


# ---------------------------------------------------------------- profiling and analytics

def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.round_measures(common.history(spark, tables_dir))


def history_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.history_quality(common.history(spark, tables_dir))


def sellthrough_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.sellthrough_trend(common.history(spark, tables_dir))


def top_exposure_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_exposure_items(common.latest(spark, tables_dir))


def promo_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.promo_load(common.latest(spark, tables_dir))


def discount_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.discount_quantiles(common.latest(spark, tables_dir))


def distinct_items_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.distinct_items(common.history(spark, tables_dir))


def changed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.changed_items(common.history(spark, tables_dir))


def elasticity_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = common.history(spark, tables_dir)
    return elasticity.refit_elasticity(hist, snapshot.latest_snapshot(hist))


# ---------------------------------------------------------------- exports, loads and merges

def snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot, commas scrubbed, exported as TSV; the previous export is archived by date."""
    from shelfcut.sources import snapshot_text

    rows = snapshot.scrub_delimiters(common.latest(spark, tables_dir))
    run_date = rows.agg(F.max("run_date")).first()[0]
    root = stage_path(spark, "snapshot_export")
    snapshot_text.export_snapshot(spark, rows, root, str(run_date))
    return rows


def snapshot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw export; lines that do not parse are quarantined with a reason."""
    from shelfcut.sources import snapshot_text

    good, bad = snapshot_text.load_snapshot_lines(tables.read_snapshot_lines(spark, tables_dir))
    bad.write.mode("overwrite").parquet(stage_path(spark, "snapshot_load_quarantine"))
    return good


def snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge weekly snapshots into a lasting item table; a later call merges only what is new."""
    path = lasting_path(spark, "item_table", tables_dir)
    upsert.merge_weeks(spark, path, common.history(spark, tables_dir))
    return upsert.read_tracked(spark, path, HISTORY_SCHEMA)


# ---------------------------------------------------------------- streaming
# Each stream has a folder for every source, so a later call goes on from the last one.

def stream_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = lasting_path(spark, "stream_latest_snapshot", tables_dir)
    return streaming.stream_latest_snapshot(spark, streaming.history_stream(spark, tables_dir), folder)


def stream_run_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = lasting_path(spark, "stream_run_gate", tables_dir)
    return streaming.stream_run_gate(spark, streaming.history_stream(spark, tables_dir), folder, CFG)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = lasting_path(spark, "stream_quarantine", tables_dir)
    return streaming.stream_quarantine(spark, streaming.history_stream(spark, tables_dir), folder, CFG)


def stream_current_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = lasting_path(spark, "stream_current_position", tables_dir)
    return streaming.stream_current_position(spark, streaming.history_stream(spark, tables_dir), folder, CFG)


def feed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current, weekly and markdown feeds as dated headerless CSV files."""
    from shelfcut.plans import nightly

    return nightly.feed_export(spark, tables_dir, CFG)


def nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate, export, batch, optimise, project, complete, report and export; resumable."""
    from shelfcut.plans import nightly

    return nightly.nightly_run(spark, tables_dir, CFG)


# ---------------------------------------------------------------- planning outlooks

def optimal_depth_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the recommended first cut sits from today's discount, per chain and division.

    One row per (org, h2, step), step = optimum's first cut minus the current
    discount in points (md0): items and their summed optimal net revenue.
    """
    b = common.saved_items(spark, tables_dir, CFG)
    best = studies.optimal_ladders(scoring.kernel_inputs(b, CFG), CFG)
    j = best.join(b.select("key", F.upper("org").alias("org"), "h2", "md0"), "key")
    return j.groupBy("org", "h2", (F.col("ladder")[0] - F.col("md0")).alias("step")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("net_rev").alias("net_rev"))


def plan_sellthrough_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plan: today's sell-through against the end-of-season sell-through the optimum projects.

    Over valid items that have an optimum: current = 1 - sum(on_hand) / sum(initial_buy);
    projected = 1 - sum(final stock) / sum(initial_buy), initial_buy NULL counted as 0;
    plus the summed projected net revenue (final) and the item count.
    """
    summary = projected_ladders(spark, tables_dir, ["is_optimum", "item_plan_name", "ib", "on_hand"]).where("is_optimum")
    g = summary.groupBy(F.col("item_plan_name").alias("plan_name")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("on_hand").alias("on_hand"),
        F.sum("ib").alias("initial_buy"),
        F.sum("final_oh").alias("final_stock"),
        F.sum("final_net").alias("net_rev"),
    )
    return g.select(
        "plan_name", "items", "on_hand", "initial_buy", "final_stock", "net_rev",
        (1 - F.try_divide(F.col("on_hand"), F.col("initial_buy"))).alias("current_sell_through"),
        (1 - F.try_divide(F.col("final_stock"), F.col("initial_buy"))).alias("projected_sell_through"),
    )
