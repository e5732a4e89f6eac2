"""Typed reads of the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcut.schema import HISTORY_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_plan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly item-in-store snapshots, one row per key and run_date (dirty)."""
    return read_table(spark, tables_dir, "plan_history").select(*HISTORY_COLUMNS)


def read_org_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain to pricing-guideline rule set; a fixed, tiny lookup."""
    return read_table(spark, tables_dir, "org_rules")


def read_placeholders(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    """Stand-in report rows ('current', 'weekly' or 'markdown') for absent chains."""
    return read_table(spark, tables_dir, f"pad_{report}")


def read_snapshot_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tab-separated snapshot export, one text line per row."""
    return read_table(spark, tables_dir, "snapshot_lines")
