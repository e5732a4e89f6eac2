"""Keyed item tables kept up to date by merges, without rewriting what is there.

A table is a folder with one partition per merge, which holds the merge's newest row of
each key.  Readers choose the newest row among all merges.  So a merge writes only its
own rows, never touches files of other merges, and merging the same rows again replaces
its partition by an equal one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcut.operators.snapshot import row_fingerprint
from shelfcut.sources import fs

#: Column that names the merge a row came with.
MERGE = "merge"


def _newest_first(rows: DataFrame, *partition: str) -> Window:
    """Newest run_date, then latest loaded_at; rows still tied in a fixed order."""
    columns = [c for c in rows.columns if c != MERGE]
    return Window.partitionBy(*partition).orderBy(F.desc("run_date"), F.desc("loaded_at"), row_fingerprint(rows.select(*columns)))


def newest(rows: DataFrame, *partition: str) -> DataFrame:
    """The newest row of each group."""
    return rows.withColumn("_nth", F.row_number().over(_newest_first(rows, *partition))).where("_nth = 1").drop("_nth")


def merge_rows(path: str, rows: DataFrame, merge: Column) -> None:
    """Merge rows into the table at ``path``; ``merge`` tells which merge each belongs to."""
    (newest(rows.withColumn(MERGE, merge), MERGE, "key").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MERGE).parquet(path))


def read_merges(spark: SparkSession, path: str, schema: T.StructType, merge_type: str = "bigint") -> DataFrame:
    """All rows of a table with the merge each came with; none if nothing was merged yet."""
    whole = T.StructType([*schema.fields, *T.StructType.fromDDL(f"{MERGE} {merge_type}").fields])
    return spark.read.schema(whole).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], whole)


def read_newest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as merged so far: one row per key."""
    return newest(read_merges(spark, path, schema), "key").drop(MERGE)


def unmerged_weeks(spark: SparkSession, path: str, history: DataFrame, version: str = "") -> dict[str, str]:
    """Snapshot dates that aren't in the table yet, or have changed since, each with a digest of its rows and ``version``."""
    rows = F.sum(F.xxhash64(*history.columns).cast("decimal(38,0)"))
    weeks = {str(r[0]): f"{r[1]} {r[2]} {version}".rstrip() for r in history.groupBy("run_date").agg(F.count("*"), rows).collect()}
    return {week: content for week, content in weeks.items() if fs.read_text(spark, f"{path}/_merged/{week}") != content}


def rows_of(history: DataFrame, weeks: Iterable[str]) -> DataFrame:
    """The history's rows of some snapshot dates."""
    wanted = F.broadcast(history.sparkSession.createDataFrame([(week,) for week in weeks], f"{MERGE} string"))
    return history.join(wanted, F.col("run_date").cast("string") == wanted[MERGE], "left_semi")


def mark_merged(spark: SparkSession, path: str, weeks: dict[str, str]) -> None:
    """Note that the table holds these snapshot dates."""
    for week, content in weeks.items():
        fs.write_text(spark, f"{path}/_merged/{week}", content)


def merge_weeks(spark: SparkSession, path: str, history: DataFrame) -> None:
    """Merge every weekly snapshot that isn't in the table yet, or has changed since.

    Each run_date is a merge of its own.  Merges don't touch each other, so a backlog of
    weeks is written in one job, with the result of one merge after the other.
    """
    weeks = unmerged_weeks(spark, path, history)
    if weeks:
        merge_rows(path, rows_of(history, weeks), F.col("run_date").cast("string"))
        mark_merged(spark, path, weeks)


def read_tracked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per key of a table of weekly merges, with its first run_date and number of snapshots."""
    rows = read_merges(spark, path, schema, "string").drop(MERGE)
    every = Window.partitionBy("key")
    return newest(rows.withColumns({"first_run_date": F.min("run_date").over(every), "snapshots": F.count("*").over(every)}), "key")


def changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """What merging ``incoming`` changes: rows that become the newest of their key, and those they replace.

    ``sign`` is 1 for the former and -1 for the latter.  Both inputs have one row per key.
    """
    own = incoming.columns
    touched = stored.join(incoming.select("key"), "key", "left_semi").select(*own, F.lit(-1).alias("sign"))
    both = incoming.withColumn("sign", F.lit(1)).unionByName(touched)
    # Of equal rows the stored one stays, so a repeated row changes nothing.
    order = Window.partitionBy("key").orderBy(F.desc("run_date"), F.desc("loaded_at"), row_fingerprint(incoming), "sign")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return both.withColumn("_winner", F.first("sign").over(whole)).where("_winner = 1").drop("_winner")
