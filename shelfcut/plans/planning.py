"""Jobs that answer planners' questions about the recommended ladders.

Like all jobs they take a session and the folder holding the input tables.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcut.config import DEFAULT_CONFIG
from shelfcut.operators import forecasts, recommendations, studies, uniform
from shelfcut.plans import common
from shelfcut.session import lasting_path, stage_path
from shelfcut.sources import tables


def uniform_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ladder per item for all its stores, and what that gives up."""
    return uniform.uniform_ladders(common.study_items(spark, tables_dir), partial(common.saved, spark, name="uniform_totals"))


def elasticity_stress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended ladders if shoppers react 20% less or more to price."""
    return studies.elasticity_stress(common.study_items(spark, tables_dir))


def guideline_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue of every chain and division under each pricing guideline."""
    return studies.guideline_comparison(common.study_items(spark, tables_dir))


def sellout_ladder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best ladder of every item that leaves no stock, beside its optimum."""
    return studies.sellout_ladder(common.study_items(spark, tables_dir))


def single_cut_whatif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real alternatives of items with a single markdown."""
    return studies.single_cut_whatif(common.study_items(spark, tables_dir))


def price_change_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket price changes that carry out the optimal ladders, also written as comma-separated text.

    The text lies under ``stages/price_changes``; a rerun replaces it.
    """
    changes = common.saved(spark, studies.price_changes(common.study_items(spark, tables_dir)), "price_changes")
    (changes.sortWithinPartitions("key", "md_seq").write.mode("overwrite").option("quote", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(stage_path(spark, "price_changes")))
    return changes


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted weekly sales against the stock drop a week later."""
    return forecasts.forecast_accuracy(common.history(spark, tables_dir))


def recommendation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ladder was recommended for each item, from which snapshot until which.

    The record outlives the call; a later call merges only snapshots that are new or have
    changed, or all of them if the guideline rules or settings have.
    """
    path, rules = lasting_path(spark, "recommendations", tables_dir), tables.read_org_rules(spark, tables_dir)
    version = hashlib.sha256(f"{common.digest(rules)} {DEFAULT_CONFIG}".encode()).hexdigest()[:16]
    save = partial(common.saved, spark, name="recommendation_items")
    recommendations.merge_snapshots(spark, path, common.history(spark, tables_dir), rules, save, version)
    return recommendations.read_periods(spark, path)
