"""Streaming intake of history rows.

Rows arrive in any batching and order.  A job keeps everything in one folder: its
checkpoint and the tables it feeds.  Started again over that folder it goes on where it
stopped; a batch that is replayed finds what it wrote before and writes the same again:

* latest snapshot: each batch is a merge of its own into a keyed table, and readers
  choose the newest row per key;
* run gate: a streaming aggregation per run_date, whose running totals live in the
  checkpoint; the (small) complete result replaces the output table;
* quarantine: failing and accepted rows of a batch are partitions of that batch;
* current position: a batch's change to the sums at the finest hierarchy grain is worked
  out against the merges of earlier batches only, so it doesn't matter which of its two
  tables a stopped batch had written.  The changes add up to a state whose size follows
  the hierarchy, and the 12 grouping sets are expanded from that.  Counts of non-NULL and
  non-zero terms keep NULL sums and zero denominators exact despite the subtractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.operators import rollups, snapshot, upsert
from shelfcut.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from shelfcut.sources import fs


def history_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """plan_history as a file stream (a single file is streamed through its folder)."""
    path = f"{tables_dir.rstrip('/')}/plan_history.parquet"
    reader = spark.readStream.schema(HISTORY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.parquet(path) if fs.is_dir(spark, path) else reader.option("pathGlobFilter", "plan_history.parquet").parquet(tables_dir)
    return files.select(*HISTORY_COLUMNS)  # folders may add columns of their own


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def stream_latest_snapshot(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Each item's newest snapshot so far."""
    table = f"{folder}/table"

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_rows(table, batch, F.lit(batch_id))

    _run(stream.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    return upsert.read_newest(spark, table, HISTORY_SCHEMA)


def stream_run_gate(spark: SparkSession, stream: DataFrame, folder: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and eligible rows per run_date so far."""
    counts = stream.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("md_count") <= cfg.max_markdowns, 1)).alias("eligible_rows"),
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/table")

    _run(counts.writeStream.outputMode("complete").foreachBatch(apply), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/table")


def _write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def stream_quarantine(spark: SparkSession, stream: DataFrame, folder: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows that cannot be optimised, with the first reason; see :func:`accepted_rows` for the others."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = snapshot.with_reject_reason(batch, cfg).select(*batch.columns, "reason").checkpoint()
        _write_batch(checked.where("reason is not null").select("key", "run_date", "loaded_at", "reason"), batch_id, f"{folder}/quarantine")
        _write_batch(checked.where("reason is null").drop("reason"), batch_id, f"{folder}/accepted")

    _run(stream.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    return _read_batches(spark, f"{folder}/quarantine", "key string, run_date date, loaded_at timestamp, reason string")


def _read_batches(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    nothing = spark.createDataFrame([], schema)
    return spark.read.schema(nothing.schema).parquet(path).select(*nothing.columns) if fs.exists(spark, path) else nothing


def accepted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the quarantine job let pass, unchanged."""
    return _read_batches(spark, f"{folder}/accepted", HISTORY_SCHEMA)


POSITION_KEYS = ["org", "season_cd", *rollups.ROLLABLE]


def position_delta(changed: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signed sums at the finest grain of rows that came (``sign`` 1) or went (-1)."""
    sums = {"items": F.sum("sign")}
    for m, term in rollups.CURRENT_TERMS.items():
        v = term()
        sums |= {
            f"{m}_v": F.sum(F.coalesce(v, F.lit(0.0)) * F.col("sign")),
            f"{m}_n": F.sum(F.when(v.isNotNull(), F.col("sign")).otherwise(0)),
            f"{m}_nz": F.sum(F.when(v != 0, F.col("sign")).otherwise(0)),
        }
    return rollups.current_rows(changed, cfg.max_markdowns).groupBy(*POSITION_KEYS).agg(*[v.alias(k) for k, v in sums.items()])


def _fold_state(rows: DataFrame) -> DataFrame:
    measures = [c for c in rows.columns if c not in (*POSITION_KEYS, "batch_id")]
    return rows.groupBy(*POSITION_KEYS).agg(*[F.sum(c).alias(c) for c in measures]).where(F.col("items") > 0)


def position_metrics(state: DataFrame) -> DataFrame:
    """Current-position metrics of the 12 grouping sets from the finest-grain state."""
    sums = {
        m: F.when(F.sum(f"{m}_n") > 0, F.when(F.sum(f"{m}_nz") > 0, F.sum(f"{m}_v")).otherwise(F.lit(0.0)))
        for m in rollups.CURRENT_TERMS
    }
    r = rollups.rollup_finest(state, ["org", "season_cd"], sums)
    return rollups.current_metrics_labelled(rollups.current_ratios(r))


def stream_current_position(spark: SparkSession, stream: DataFrame, folder: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current-position metrics over the newest snapshots so far."""
    table, deltas = f"{folder}/table", f"{folder}/changes"

    def apply(batch: DataFrame, batch_id: int) -> None:
        earlier = upsert.read_merges(spark, table, HISTORY_SCHEMA).where(F.col(upsert.MERGE) < batch_id).drop(upsert.MERGE)
        incoming = upsert.newest(batch, "key")
        stored = upsert.newest(earlier.join(incoming.select("key"), "key", "left_semi").select(*earlier.columns), "key")
        _write_batch(position_delta(upsert.changes(incoming, stored), cfg), batch_id, deltas)
        upsert.merge_rows(table, batch, F.lit(batch_id))

    _run(stream.writeStream.foreachBatch(apply), f"{folder}/checkpoint")
    if not fs.exists(spark, deltas):
        nothing = upsert.changes(spark.createDataFrame([], HISTORY_SCHEMA), spark.createDataFrame([], HISTORY_SCHEMA))
        return position_metrics(_fold_state(position_delta(nothing, cfg)))
    return position_metrics(_fold_state(spark.read.parquet(deltas)))


# The same results stated in DuckDB SQL over the raw tables (views named after them); the tests compare.

RUN_DATE_COUNTS_SQL = """
SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE md_count < 6) AS eligible_rows
FROM plan_history GROUP BY run_date
"""
