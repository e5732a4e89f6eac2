"""How operators read and return rows.

An operator takes any table with a text column.  The columns named in ``carry`` come
back inside one struct column ``row``, so an input column may have any name, that of
a result included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from shelfcut.llm.words import chunks


def carried(frame: DataFrame, carry: Sequence[str]):
    """The struct ``row`` of the carried columns."""
    return F.struct(*[frame[c] for c in carry]).alias("row")


#: Rows of a narrow table (16-32 MB) that may be broadcast.
BROADCAST_ROWS = 1_000_000


def small_side(frame: DataFrame) -> DataFrame:
    """Mark a table for broadcasting if a count shows that it is small; else Spark shuffles it."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


#: Keys, the most frequent ones, whose rows :func:`add_labels` deals to several tasks.
HOT_KEYS = 100
#: Tasks, at most, that share the rows of one key.
SHARES = 1000


def add_labels(frame: DataFrame, key: str, labels: DataFrame, how: str = "left") -> DataFrame:
    """Join ``labels``, one row per key, to a table in which one key may hold a third of all rows.

    Rows of the most frequent keys are dealt into shares, about as large as the rows of
    the least frequent of these keys, and their labels are copied to every share.
    ``frame`` is read twice, so it should be saved or cheap; a null key has no label.
    """
    top = frame.groupBy(key).count().where(F.col(key).isNotNull()).orderBy(F.desc("count"), key).limit(HOT_KEYS).collect()
    least = top[-1]["count"] if top else 1
    shares = [(r[key], min(SHARES, -(-r["count"] // least))) for r in top if r["count"] > least]
    if not shares:
        return frame.join(labels, key, how)
    hot = F.broadcast(frame.sparkSession.createDataFrame(shares, T.StructType([frame.schema[key], T.StructField("_shares", T.LongType())])))
    count = F.coalesce("_shares", F.lit(1))
    dealt = frame.join(hot, key, "left").withColumn("_share", F.pmod(F.monotonically_increasing_id(), count)).drop("_shares")
    copied = labels.join(hot, key, "left").withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), count - 1))).drop("_shares")
    return dealt.join(copied, [key, "_share"], how).drop("_share")


def map_texts(
    frame: DataFrame,
    text: str,
    carry: Sequence[str],
    results: str,
    prepare: Callable[[], Callable[[pa.Array], list]],
) -> DataFrame:
    """Run a function over the text column, a few MB at a time; return ``row`` and its results.

    ``prepare`` runs once in each task and returns the function; ``results`` is the
    schema of what that returns for each text.
    """
    rows = frame.select(carried(frame, carry), frame[text].cast("string").alias("text"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(results)])
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for part in chunks(batches):
            yield pa.RecordBatch.from_arrays([part.column("row"), *map(pa.array, work(part.column("text")))], names=names)

    return rows.mapInArrow(run, schema)
