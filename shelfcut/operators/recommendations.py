"""A lasting record of the ladder recommended for each item from one weekly snapshot to the next.

The table at a path has one partition per snapshot date, which holds the best ladder of
every key, or none.  A merge writes only the dates that are new or have changed, so
snapshots may arrive late, twice or in any order.  Periods of one recommendation are
worked out on reading: a late snapshot thereby corrects those it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.operators import ladders, snapshot, studies, upsert

WEEKLY_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("ladder", T.ArrayType(T.IntegerType())), T.StructField("net_rev", T.DoubleType()),
])


def weekly_ladders(history: DataFrame, org_rules: DataFrame, save: Callable[[DataFrame], DataFrame],
                   cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The best ladder of every key in every snapshot, as if that were its latest; none for items that cannot be optimised.

    ``save`` writes a table that is read more than once and reads it back.
    """
    newest = upsert.newest(history, "run_date", "key")
    items = ladders.guideline_bounds(snapshot.valid_items(newest, cfg), org_rules)
    # The season model passes keys on as they are, so one that holds the date keeps the snapshots apart.
    dated = F.concat(F.date_format("run_date", "yyyy-MM-dd"), F.lit(" "), F.col("key"))
    best = studies.optimal_ladders(save(studies.study_inputs(items.withColumn("key", dated), cfg)), cfg)
    snapshots = history.select("key", "run_date").distinct().withColumn("dated", dated)
    return snapshots.join(best.withColumnRenamed("key", "dated"), "dated", "left").select(*WEEKLY_SCHEMA.names)


def merge_snapshots(spark: SparkSession, path: str, history: DataFrame, org_rules: DataFrame, save: Callable[[DataFrame], DataFrame],
                    version: str = "", cfg: ModelConfig = DEFAULT_CONFIG) -> list[str]:
    """Merge every snapshot date that is new, has changed or was judged under another ``version`` of the rules.

    Returns the merged dates.  A backlog is one job, with the result of one merge after the other.
    """
    weeks = upsert.unmerged_weeks(spark, path, history, version)
    if weeks:
        rows = weekly_ladders(upsert.rows_of(history, weeks), org_rules, save, cfg)
        (rows.withColumn(upsert.MERGE, F.col("run_date").cast("string")).repartition(upsert.MERGE, F.pmod(F.xxhash64("key"), F.lit(8)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(upsert.MERGE).parquet(path))
        upsert.mark_merged(spark, path, weeks)
    return sorted(weeks)


def periods(weekly: DataFrame) -> DataFrame:
    """Neighbouring snapshots of a key with the same ladder, as one row.

    ``valid_to`` is the date of the snapshot that ended the period, by another ladder or
    none; weeks without a snapshot end nothing.
    """
    by_date = Window.partitionBy("key").orderBy("run_date")
    changed = ~F.col("ladder").eqNullSafe(F.lag("ladder").over(by_date))
    return (
        weekly.withColumn("changed", changed.cast("int"))
        .withColumn("period", F.sum("changed").over(by_date))
        .groupBy("key", "period")
        .agg(F.min("run_date").alias("valid_from"), F.first("ladder").alias("ladder"), F.count("*").alias("snapshots"),
             F.min_by("net_rev", "run_date").alias("first_net"), F.max_by("net_rev", "run_date").alias("last_net"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("key").orderBy("valid_from")))
        .where("ladder is not null")
        .select("key", "valid_from", "valid_to", "ladder", "snapshots", "first_net", "last_net")
    )


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """The periods of all snapshots merged so far."""
    return periods(upsert.read_merges(spark, path, WEEKLY_SCHEMA, "string"))
