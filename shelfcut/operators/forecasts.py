"""How well predicted weekly sales match the stock that left the shelves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forecast_accuracy(history: DataFrame) -> DataFrame:
    """Predicted sales against the stock drop to the snapshot exactly seven days later.

    Per chain and division of the earlier snapshot.  Pairs whose stock rose are counted as
    ``restocked`` and nowhere else; pairs that lack a stock or the prediction are ignored.
    Of several rows of a key and run_date the one that landed last counts.
    """
    rows = history.select("key", "run_date", "loaded_at", F.upper("org").alias("org"), "h2", "on_hand", "predicted_sale")
    landed = Window.partitionBy("key", "run_date").orderBy(F.desc("loaded_at"))
    week_later = Window.partitionBy("key").orderBy(F.unix_date("run_date")).rangeBetween(7, 7)
    # Dealt by key once; both windows then work where the rows are.
    pairs = (
        rows.repartition("key").withColumn("nth", F.row_number().over(landed)).where("nth = 1")
        .withColumn("sold", F.col("on_hand") - F.first("on_hand").over(week_later))
        .where("sold is not null and predicted_sale is not null")
    )
    drop = F.col("sold") >= 0

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(drop, value)), F.lit(0.0))

    sums = pairs.groupBy("org", "h2").agg(
        F.count_if(drop).alias("pairs"), F.count_if(~drop).alias("restocked"),
        total(F.col("predicted_sale")).alias("predicted"), total(F.col("sold")).alias("actual"),
        total(F.abs(F.col("predicted_sale") - F.col("sold"))).alias("abs_error"))
    return sums.withColumns({
        "ratio": F.try_divide("predicted", "actual"), "error_rate": F.try_divide("abs_error", "actual"),
    })


# The same result stated in DuckDB SQL over the raw tables (views named after them); the tests compare.

FORECAST_ACCURACY_SQL = """
WITH r AS (
  SELECT * FROM plan_history
  QUALIFY row_number() OVER (PARTITION BY key, run_date ORDER BY loaded_at DESC) = 1),
p AS (
  SELECT upper(a.org) AS org, a.h2, a.predicted_sale AS said, a.on_hand - b.on_hand AS sold
  FROM r a JOIN r b ON a.key = b.key AND b.run_date = a.run_date + 7
  WHERE a.on_hand - b.on_hand IS NOT NULL AND a.predicted_sale IS NOT NULL),
s AS (
  SELECT org, h2, count(*) FILTER (WHERE sold >= 0) AS pairs, count(*) FILTER (WHERE sold < 0) AS restocked,
         coalesce(sum(said) FILTER (WHERE sold >= 0), 0) AS predicted,
         coalesce(sum(sold) FILTER (WHERE sold >= 0), 0) AS actual,
         coalesce(sum(abs(said - sold)) FILTER (WHERE sold >= 0), 0) AS abs_error
  FROM p GROUP BY ALL)
SELECT *, predicted / nullif(actual, 0) AS ratio, abs_error / nullif(actual, 0) AS error_rate FROM s
"""
