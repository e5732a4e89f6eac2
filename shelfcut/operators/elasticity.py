"""Refitting price elasticity per class from the snapshot history.

Between consecutive snapshots of an item the stock drop approximates the
week's unit sales.  For three consecutive snapshots the ratio of two drops
against the ratio of the selling prices gives one observation of the
elasticity ``e`` in ``drop_2 / drop_1 = (price_2 / price_1) ** e``.  Per class
the log-log slope through the origin, ``sum(x*y) / sum(x*x)``, is the fitted
elasticity; it is blended with the current input in proportion to the
evidence (``n / (n + prior_weight)``).  Everything is sums, so the fit is
one aggregation with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcut.operators.profiling import one_row_per_key_date


def refit_elasticity(history: DataFrame, latest: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Per class: observations, fitted elasticity, current mean input and the blended value."""
    rows = one_row_per_key_date(history).where(
        F.col("on_hand").isNotNull() & F.col("disc").isNotNull() & (F.col("disc") < 1)
    )
    w = Window.partitionBy("key").orderBy("run_date")
    price = 1 - F.col("disc")
    steps = rows.select(
        "key", "run_date", "h1", "h2", "h3", "h4",
        (F.lag("on_hand", 1).over(w) - F.col("on_hand")).alias("drop"),
        F.log(F.try_divide(price, F.lag(price, 1).over(w))).alias("dp"),
    )
    triples = steps.select(
        "h1", "h2", "h3", "h4",
        F.col("dp").alias("x"),
        F.log(F.try_divide(F.col("drop"), F.lag("drop", 1).over(w))).alias("y"),
    ).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & (F.col("x") != 0)
        & ~F.isnan("y")
    )
    fit = triples.groupBy("h1", "h2", "h3", "h4").agg(
        F.count(F.lit(1)).alias("observations"),
        F.try_divide(F.sum(F.col("x") * F.col("y")), F.sum(F.col("x") * F.col("x"))).alias("fitted_pe"),
    )
    current = latest.where(F.col("initial_pe").isNotNull()).groupBy("h1", "h2", "h3", "h4").agg(
        F.avg("initial_pe").alias("current_pe"), F.count(F.lit(1)).alias("items")
    )
    out = current.join(fit, ["h1", "h2", "h3", "h4"], "left").fillna({"observations": 0})
    share = F.col("observations") / (F.col("observations") + F.lit(prior_weight))
    blended = F.when(F.col("fitted_pe").isNull(), F.col("current_pe")).otherwise(
        share * F.col("fitted_pe") + (1 - share) * F.col("current_pe")
    )
    return out.select(
        "h1", "h2", "h3", "h4", "items", F.col("observations").cast("bigint"), "fitted_pe", "current_pe",
        blended.alias("refreshed_pe"),
    )
