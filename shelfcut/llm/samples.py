"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(texts: DataFrame, labels: DataFrame, label: str, usable: Column, size: int) -> DataFrame:
    """At most ``size`` texts with their ``label`` (0 or 1), in an order that depends on ids alone.

    Both tables have doc_id.  Ids for which ``usable`` doesn't hold are left out, as are
    null labels; an id with several labels counts as labelled 1 if any is.
    """
    chosen = (
        labels.where(usable & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    )
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label").limit(2 * size)


def remainder(column: str, divisor: int) -> Column:
    """crc32 of an id as text, modulo a divisor: splits ids into folds that never change."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
