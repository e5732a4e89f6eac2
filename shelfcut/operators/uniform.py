"""One markdown ladder per item for all its stores.

Every store scores its own ladders; the scores of ladders that all stores may
follow are added up in one vector per item, before any of them becomes a row.
Stores of an item normally meet in one task, which settles the item at once.
An item with very many stores is dealt over several tasks, and only then do
vectors of partial totals travel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.operators import recurrence as R
from shelfcut.operators import scoring

#: What the stores of an item have in common; NULL is a value of its own.
ITEM = ["org", "h5", "plan_name", "md_count"]
#: Stores of one item that a task scores, about.
STORES_PER_TASK = 512

_PARTIAL = ("item string, org string, h5 bigint, plan_name string, md_count int, stores bigint, shared_lo int, shared_hi int, "
            "shared_pruned bigint, here bigint, store_net double, ladder array<int>, uniform_net double, totals array<double>")


def with_shared_range(items: DataFrame) -> DataFrame:
    """Adds how many stores an item has and which first cuts all of them may take."""
    shared = items.groupBy(*[F.col(c).alias(f"_{c}") for c in ITEM]).agg(
        F.count("*").alias("stores"), F.max("lo").alias("shared_lo"), F.min("hi").alias("shared_hi"),
        # One bit for each first cut that some store has to skip.
        F.coalesce(F.bit_or(F.expr("shiftleft(1L, cast(f_pruned / 5 as int))")), F.lit(0)).cast("bigint").alias("shared_pruned"))
    same = [items[c].eqNullSafe(shared[f"_{c}"]) for c in ITEM]
    return items.join(shared, same).drop(*[f"_{c}" for c in ITEM])


def _settled(md_count: int, lo: int, hi: int, pruned: int, totals: np.ndarray) -> tuple[int, float]:
    """Dimension row and total of the best shared ladder, ties to the smallest; -1 without one."""
    start = int(R.candidate_slices(np.array([md_count]), np.array([lo]), np.array([hi]))[0][0])
    first = R.DIM_FIRST[start:start + len(totals)]
    score = np.where(pruned >> (first // 5) & 1, -np.inf, totals).astype(np.float32)
    best = int(score.argmax()) if len(score) else -1
    return (start + best, totals[best]) if best >= 0 and score[best] > -np.inf else (-1, np.nan)


def _item_totals(chunk: scoring.Candidates) -> pa.RecordBatch:
    """One row per item of a chunk: its ladder if all its stores are here, else the totals so far."""
    net = chunk.season().final_net
    own = chunk.best(net)
    begins = chunk.items.start
    ids = chunk.batch.column(chunk.batch.schema.get_field_index("item")).slice(begins, len(chunk.items)).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(ids))))
    head = chunk.batch.take(pa.array(starts + begins))
    lo, hi, pruned, md_count, stores = (R._col(head, c, np.int64) for c in ("shared_lo", "shared_hi", "shared_pruned", "md_count", "stores"))
    slices, size = R.candidate_slices(md_count, lo, hi)
    offset = np.append(0, np.cumsum(size))
    mine = run[chunk.item - begins]
    shared = (chunk.first_cut >= lo[mine]) & (chunk.first_cut <= hi[mine])
    totals = np.bincount((offset[mine] + chunk.rows - slices[mine])[shared], net[shared], offset[-1])
    here = np.bincount(run, minlength=len(starts))
    store_net = np.bincount(run, np.where(own >= 0, net[own], 0), len(starts))
    whole = here == stores
    ladder, best = np.full(len(starts), -1), np.full(len(starts), np.nan)
    for i in np.flatnonzero(whole):
        ladder[i], best[i] = _settled(md_count[i], lo[i], hi[i], pruned[i], totals[offset[i]:offset[i + 1]])
    kept = {c: head.column(head.schema.get_field_index(c)) for c in ("item", *ITEM, "stores", "shared_lo", "shared_hi", "shared_pruned")}
    return pa.RecordBatch.from_pydict(kept | {
        "here": here, "store_net": store_net, "ladder": scoring.ladder_lists(ladder),
        "uniform_net": pa.array(best, mask=ladder < 0),
        "totals": pa.array([None if done else totals[a:b] for done, a, b in zip(whole, offset, offset[1:])], pa.list_(pa.float64())),
    })


def _add_up(parts: pa.Table) -> pa.Table:
    """Settle an item whose stores were scored in several places."""
    first = parts.slice(0, 1)
    value = lambda name: first.column(name)[0].as_py()
    totals = np.sum([part.values.to_numpy() for part in parts.column("totals")], axis=0)
    row, best = _settled(*map(value, ("md_count", "shared_lo", "shared_hi", "shared_pruned")), totals)
    columns = {c: first.column(c) for c in (*ITEM, "stores")}
    return pa.table(columns | {
        "ladder": scoring.ladder_lists(np.array([row])), "uniform_net": pa.array([best if row >= 0 else None], pa.float64()),
        "store_net": [float(np.sum(parts.column("store_net").to_numpy()))],
    })


def uniform_ladders(items: DataFrame, save, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Choose one ladder for all stores of an item by total net revenue.

    ``items`` are saved study inputs and ``save`` writes a table and reads it back.
    Returns per chain, item, plan and markdown count its stores, the ladder that all of
    them may follow with the highest total (``uniform_net``), and what they earn with
    their own optima (``store_net``).  Without a shared ladder it is NULL.
    """
    part = F.pmod(F.xxhash64("key"), F.ceil(F.col("stores") / STORES_PER_TASK))
    dealt = with_shared_range(items).withColumn("item", F.md5(F.to_json(F.struct(*ITEM)).cast("binary"))).withColumn("part", part)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in scoring.candidates(batches, cfg, "lo", "hi"):
            yield _item_totals(chunk)

    tasks = scoring.scoring_tasks(items, cfg)
    scored = save(dealt.repartition(tasks, "item", "part").sortWithinPartitions("item").mapInArrow(run, _PARTIAL))
    columns = [*ITEM, "stores", "ladder", "uniform_net", "store_net"]
    schema = scored.select(*columns).schema
    split = scored.where("totals is not null").groupBy("item").applyInArrow(_add_up, schema)
    return scored.where("totals is null").select(*columns).unionByName(split)
