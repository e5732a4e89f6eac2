"""Shared building blocks of the jobs: the inputs every stage starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.operators import ladders, projection, slot_sums, snapshot, studies
from shelfcut.session import run_path
from shelfcut.sources import tables


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_plan_history(spark, tables_dir)


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.latest_snapshot(history(spark, tables_dir))


def valid_items(spark: SparkSession, tables_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    return snapshot.valid_items(latest(spark, tables_dir), cfg)


def bounded_items(spark: SparkSession, tables_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid items with guideline bounds."""
    return ladders.guideline_bounds(valid_items(spark, tables_dir, cfg), tables.read_org_rules(spark, tables_dir))


def digest(table: DataFrame) -> str:
    """Changes with any row of a table, not with their order."""
    return str(tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()))


def saved(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write a table that a job reads more than once, and read it back."""
    path = run_path(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def saved_items(spark: SparkSession, tables_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid items with guideline bounds, decoded once."""
    return saved(spark, bounded_items(spark, tables_dir, cfg), "items")


def projection_items(spark: SparkSession, tables_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the season model and the what-if table need of each valid item, worked out once."""
    return saved(spark, projection.projection_inputs(bounded_items(spark, tables_dir, cfg), cfg), "projection_items")


def study_items(spark: SparkSession, tables_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the studies of recommended ladders need of each valid item, worked out once."""
    return saved(spark, studies.study_inputs(bounded_items(spark, tables_dir, cfg), cfg), "study_items")


def saved_parts(spark: SparkSession, bounded: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bounded items in parts that follow the hierarchy, with the ladders chosen for each, worked out once."""
    inputs = saved(spark, slot_sums.rollup_inputs(bounded, cfg), "rollup_items")
    return saved(spark, slot_sums.in_parts(inputs, cfg), "rollup_parts")
