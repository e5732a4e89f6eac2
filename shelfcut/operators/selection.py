"""What-if ladders chosen, and projected, in the task that scored them.

All ladders of an item are scored together, so its optimum, the scenario flags
and the what-if slots can be told there.  Neither the other ladders nor the weekly
rows of the chosen ones have to travel.  The rules are those of
:mod:`shelfcut.operators.scenarios` and :mod:`shelfcut.operators.whatif`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfcut.config import DEFAULT_CONFIG, ModelConfig
from shelfcut.operators import recurrence as R
from shelfcut.operators import scoring
from shelfcut.operators.scoring import WEEKLY_FIELDS, Candidates
from shelfcut.operators.whatif import slot_table

#: Ladders whose weeks are worked out at once.
LADDERS_AT_ONCE = 16_384


@dataclass
class Tagged:
    """Ladders within reach of their item's optimum: their places in a chunk, and their tags."""

    which: np.ndarray
    optimum: np.ndarray
    depth: np.ndarray
    is_optimum: np.ndarray
    first_cut: np.ndarray
    parallel: np.ndarray
    partial: np.ndarray
    reoptimized: np.ndarray

    def only(self, rows: np.ndarray) -> Tagged:
        return Tagged(*[getattr(self, name)[rows] for name in self.__dataclass_fields__])

    def chosen(self) -> Tagged:
        """The optimum and the ladders of any scenario."""
        return self.only(self.is_optimum | self.first_cut | self.parallel | self.partial | self.reoptimized)

    def columns(self) -> dict[str, np.ndarray]:
        return {"is_optimum": self.is_optimum, "scenario1": self.first_cut, "scenario2": self.parallel | self.partial,
                "scenario3": self.reoptimized}


def tag(chunk: Candidates, net: np.ndarray, legit: np.ndarray) -> Tagged:
    """Tag the ladders of a chunk whose first cut lies at a what-if depth from the optimum's."""
    best = chunk.best(net, legit)[chunk.item - chunk.items.start]
    away = np.where(best >= 0, chunk.first_cut - chunk.first_cut[best], R.HIGHEST_CUT)
    which = np.flatnonzero(np.isin(np.arange(-R.HIGHEST_CUT, R.HIGHEST_CUT + 1), (0, *chunk.cfg.depths))[away + R.HIGHEST_CUT])
    optimum, score, item, d1 = best[which], net[which].astype(np.float32), chunk.item[which], away[which]
    score[np.isnan(score)] = -np.inf
    moved = d1 != 0
    # How the cuts differ, against the first k of them moving like the first.
    apart = R.DIM_CODE[chunk.rows[which]] - R.DIM_CODE[chunk.rows[optimum]]
    like_first = [d1 // R.STEP * sum(1 << 8 * i for i in range(k)) for k in range(R.MAX_STAGES + 1)]
    parallel = moved & (apart == np.choose(chunk.block.md_count[item], like_first))
    lead = np.zeros(len(which), dtype=np.int64)
    for k in (2, 3, 4):
        lead[moved & (apart == like_first[k])] = k
    # Ladders of one item with the same first cut stand together, smallest first.
    starts = np.flatnonzero((np.diff(item, prepend=-1) != 0) | (np.diff(d1, prepend=0) != 0))
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(which))))
    reoptimized = np.zeros(len(which), dtype=bool)
    partial = reoptimized
    if len(which):
        top = np.flatnonzero(score == np.maximum.reduceat(score, starts)[group])
        reoptimized[top[np.diff(group[top], prepend=-1) != 0]] = True
        reoptimized &= moved
        partial = ~np.logical_or.reduceat(parallel, starts)[group] & (lead >= 2) & (lead == np.maximum.reduceat(lead, starts)[group])
    return Tagged(which, optimum, d1, which == optimum, moved & (apart == like_first[1]), parallel, partial, reoptimized)


def slots(chunk: Candidates, tagged: Tagged) -> np.ndarray:
    """One bit for each what-if slot that a chosen ladder stands for (see ``whatif.with_slots``)."""
    s1, s2, s3 = (tagged.columns()[f"scenario{s}"] for s in (1, 2, 3))
    fits = {0: tagged.is_optimum, 1: s1 & ~s2, 2: s2 & ~s1, 3: s3 & ~(s1 & s2)}
    table = slot_table(chunk.cfg)
    out = np.zeros(len(tagged.which), dtype=np.int32)
    for scenario, depth, _, _, n in table:
        out[fits[scenario] & (tagged.depth == depth)] |= 1 << n
    taken = np.zeros(chunk.block.n, dtype=np.int32)
    item = chunk.item[tagged.which]
    np.bitwise_or.at(taken, item, out)
    return np.where(tagged.is_optimum, out | (((1 << len(table)) - 1) ^ taken[item]), out).astype(np.int32)


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel().astype(np.int32)))


TAGGED_SCHEMA = ("key string, md_count int, ladder array<int>, legit boolean, net_rev double, peak_net double, opt array<int>, "
                 "depths array<int>, depth int, is_optimum boolean, scenario1 boolean, scenario2 boolean, scenario3 boolean, "
                 "parallel boolean, partial boolean")


def tagged_ladders(inputs: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG, chosen: bool = True) -> DataFrame:
    """Ladders of all items within reach of the optimum, with their tags (see ``scenarios.tag_ladders``).

    ``inputs`` comes from ``scoring.kernel_inputs``.  With ``chosen`` only the optimum and
    the ladders of a scenario are returned.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in scoring.candidates(batches, cfg):
            season, legit = chunk.season(), chunk.within("lo", "hi")
            found = tag(chunk, season.final_net, legit)
            found = found.chosen() if chosen else found
            at = found.which
            yield pa.RecordBatch.from_pydict({
                "key": chunk.column("key", at), "md_count": chunk.column("md_count", at), "ladder": chunk.ladders(at),
                "legit": legit[at], "net_rev": season.final_net[at], "peak_net": season.peak_net[at],
                "opt": chunk.ladders(found.optimum), "depths": _lists(R.DIM_CUTS[chunk.rows[at]] - R.DIM_CUTS[chunk.rows[found.optimum]]),
                "depth": found.depth.astype(np.int32),
                **found.columns(), "parallel": found.parallel, "partial": found.partial,
            })

    return scoring.spread(inputs, cfg).mapInArrow(run, TAGGED_SCHEMA)


def week_lists(weekly: dict[str, np.ndarray]) -> pa.Array:
    """Weekly figures of folded ladders, a list for each."""
    valid = weekly["valid"]
    kinds = {T.IntegerType: np.int32, T.BooleanType: bool, T.DoubleType: np.float64}
    rows = pa.StructArray.from_arrays([pa.array(weekly[name][valid].astype(kinds[type(kind)])) for name, kind in WEEKLY_FIELDS],
                                      [name for name, _ in WEEKLY_FIELDS])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(valid.sum(axis=1))).astype(np.int32)), rows)


Task = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def projecting(inputs: T.StructType, carry: Sequence[str], cfg: ModelConfig = DEFAULT_CONFIG) -> tuple[Task, T.StructType]:
    """What a task does for :func:`project_ladders`, and the columns it makes."""
    made = {f.name: f for f in T.StructType.fromDDL("ladder array<int>, depth int, legit boolean, is_optimum boolean, "
                                                    "scenario1 boolean, scenario2 boolean, scenario3 boolean, slots int")}
    week = T.StructType([T.StructField(name, kind) for name, kind in WEEKLY_FIELDS])
    schema = T.StructType([*[made.get(c) or inputs[c] for c in carry], T.StructField("weeks", T.ArrayType(week))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in scoring.candidates(batches, cfg):
            legit = chunk.within("lo", "hi")
            found = tag(chunk, chunk.season().final_net, legit).chosen()
            bits = slots(chunk, found)
            for start in range(0, len(bits), LADDERS_AT_ONCE):
                part = found.only(slice(start, start + LADDERS_AT_ONCE))
                tags = part.columns() | {"ladder": chunk.ladders(part.which), "depth": part.depth.astype(np.int32),
                                         "legit": legit[part.which], "slots": bits[start:start + LADDERS_AT_ONCE]}
                yield pa.RecordBatch.from_pydict({c: tags[c] if c in tags else chunk.column(c, part.which) for c in carry}
                                                 | {"weeks": week_lists(chunk.only(part.which).season(detail=True).weekly)})

    return run, schema


def project_ladders(inputs: DataFrame, carry: Sequence[str], cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The optimum and every what-if ladder of all items, each with its ``weeks``.

    ``inputs`` holds the columns of ``scoring.kernel_inputs`` with cost; ``carry`` names
    tags and input columns to return.
    """
    return scoring.spread(inputs, cfg).mapInArrow(*projecting(inputs.schema, carry, cfg))
