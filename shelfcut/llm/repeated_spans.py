"""Removal of word sequences that occurred before, found through difference-cover anchors.

Anchors are hashes of short word runs that begin where the word position modulo
``PERIOD`` lies in a difference cover: for any two alignments of the same passage some
offset below ``PERIOD`` is covered in both.  So two equal windows of ``WINDOW`` words
always share an anchor, though only 4 of 13 positions are hashed.  Anchors that occur
more than once are then extended: all windows around them are hashed in full, and every
window but the first of its kind marks its words.

Of equal texts only the first is searched: every window of the others starts earlier there.

Positions are compared by document id, then position.  Documents that share an id are
ordered by their text and told apart by a copy number in the high bits of ``place``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from shelfcut.llm.rows import carried
from shelfcut.llm.words import IS_SPACE, Words, chunks, mix, runs, split_words

WINDOW = 20
PERIOD = 13
#: Every difference modulo 13 is the difference of two of these.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

COPY_SHIFT = 40
#: Text that is searched for repeats before anything is shuffled.
LOCAL_BYTES = 2 << 20
_COVERED = np.isin(np.arange(PERIOD), COVER)


def _places(part: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document key and place of each word."""
    owner = words.owner()
    place = np.arange(len(owner)) - words.first[owner] + (part.column("copy").to_numpy().astype(np.int64) << COPY_SHIFT)[owner]
    return part.column("k").to_numpy()[owner], place


def _fits(words: Words, length: int) -> np.ndarray:
    """Whether ``length`` words from each word on belong to its document."""
    return np.arange(len(words.starts)) + length <= words.first[1:][words.owner()]


def _apart(hashes: np.ndarray, k: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Keys that no other row shares, for rows whose fate is known already."""
    return mix(hashes ^ mix(k.astype(np.uint64) + mix(place.astype(np.uint64))))


def _marked(part: pa.RecordBatch, words: Words, column: str, before: int, after: int) -> np.ndarray:
    """Words from ``before`` ahead of each listed place to ``after`` behind it, within its document."""
    lists = part.column(column)
    owner = pc.list_parent_indices(lists).to_numpy()
    places = pc.list_flatten(lists).to_numpy()
    own = places >> COPY_SHIFT == part.column("copy").to_numpy()[owner]
    owner, at = owner[own], (places[own] & ((1 << COPY_SHIFT) - 1)) + words.first[owner[own]]
    steps = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(steps, np.maximum(at - before, words.first[owner]), 1)
    np.add.at(steps, np.minimum(at + after + 1, words.first[owner + 1]), -1)
    return np.cumsum(steps[:-1]) > 0


def _rows(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def anchor_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor; those that a chunk repeats are counted there, so a hot anchor stays small."""
    for part in chunks(batches, limit=LOCAL_BYTES):
        words = split_words(part.column("text"))
        k, place = _places(part, words)
        position = place & ((1 << COPY_SHIFT) - 1)
        use = np.flatnonzero(_COVERED[position % PERIOD] & _fits(words, ANCHOR) & (words.counts >= WINDOW)[words.owner()])
        if len(use):
            hashes = runs(words.hashes(), ANCHOR)[use]
            _, first, inverse, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            again = np.ones(len(use), dtype=bool)
            again[first] = False
            hashes[again] = _apart(hashes[again], k[use][again], place[use][again])
            yield _rows(h=hashes.view(np.int64), k=k[use], place=place[use], n=np.minimum(count[inverse], 2).astype(np.int32))


def window_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window around a repeated anchor; ``later`` marks those with an earlier one in the chunk."""
    for part in chunks(batches, limit=LOCAL_BYTES):
        words = split_words(part.column("text"))
        near = _marked(part, words, "places", PERIOD - 1, 0)
        use = np.flatnonzero(near & _fits(words, WINDOW))
        if len(use):
            k, place = (x[use] for x in _places(part, words))
            hashes = runs(words.hashes(), WINDOW)[use]
            order = np.lexsort((place, k, hashes))
            later = np.zeros(len(use), dtype=bool)
            later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
            hashes[later] = _apart(hashes[later], k[later], place[later])
            yield _rows(h=hashes.view(np.int64), k=k, place=place, later=later)


def cut_texts(words: Words, removed: np.ndarray, keep_layout: bool) -> pa.Array:
    """The texts without the removed words: the others joined by one space, or as they stood."""
    data, offsets = words.data, words.offsets
    steps = np.zeros(len(data) + 2, dtype=np.int64)
    if keep_layout:
        gone = np.flatnonzero(removed)
        stops = np.append(words.starts, len(data))[gone + 1]
        stops = np.minimum(stops, offsets[1:][words.owner()[gone]])
        np.add.at(steps, words.starts[gone], -1)
        np.add.at(steps, stops, 1)
        keep = np.cumsum(steps)[: len(data)] == 0
    else:
        kept = np.flatnonzero(~removed)
        owner = words.owner()[kept]
        last = np.append(owner[1:] != owner[:-1], True)[: len(kept)]
        np.add.at(steps, words.starts[kept], 1)
        np.add.at(steps, words.ends[kept] + ~last, -1)
        keep = np.cumsum(steps)[: len(data)] > 0
        data = np.where(IS_SPACE[data], np.uint8(0x20), data)
    sizes = np.append(0, np.cumsum(keep))[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(sizes), pa.py_buffer(data[keep])]).cast(pa.string())


def remove_repeats(
    frame: DataFrame, text: str = "text", order: str = "doc_id", carry: tuple[str, ...] = ("doc_id",), keep_layout: bool = False
) -> DataFrame:
    """Cut every word covered by 20 words whose sequence also starts earlier.

    Returns ``row`` (the carried columns), ``n_words``, ``n_removed`` and ``kept``: what
    is left, joined by single spaces or with ``keep_layout`` as it stood.  ``order``
    names an integer column; a null there comes first.  Null and empty texts have no
    words, and texts of fewer than 20 words lose none.  Of repeated rows the first
    stays.  Windows and texts are compared by 64-bit hashes.
    """
    text_hash = F.xxhash64("text")
    # Rows without an id get one below all others, by text, so that they don't meet under one key.
    key = F.coalesce("id", F.lit(-(1 << 63)) + F.shiftrightunsigned(text_hash, 2))
    texts = frame.select(
        carried(frame, carry), frame[order].cast("long").alias("id"), frame[text].cast("string").alias("text")
    ).select("row", key.alias("k"), "text")
    firsts = texts.groupBy(text_hash.alias("text_hash")).agg(F.min("k").alias("k")).groupBy("k").agg(F.collect_list("text_hash").alias("firsts"))
    of_one_id = Window.partitionBy("k").orderBy("text_hash")
    documents = (
        texts.withColumn("text_hash", text_hash)
        .withColumns({"copy": F.row_number().over(of_one_id), "repeats": F.lag("text_hash").over(of_one_id).eqNullSafe(F.col("text_hash"))})
        .join(firsts, "k", "left")
        .withColumn("original", F.coalesce(F.array_contains("firsts", F.col("text_hash")), F.lit(False)) & ~F.col("repeats"))
        .select("row", "k", "text", "copy", "original")
    )

    anchors = documents.where("original").mapInArrow(anchor_rows, "h long, k long, place long, n int")
    repeated = (
        anchors.withColumn("n", F.sum("n").over(Window.partitionBy("h")))
        .where("n > 1").groupBy("k").agg(F.collect_list("place").alias("places"))
    )
    windows = documents.join(repeated, "k").mapInArrow(window_rows, "h long, k long, place long, later boolean")
    first = Window.partitionBy("h").orderBy("k", "place")
    removed = (
        windows.withColumn("nth", F.row_number().over(first))
        .where("later or nth > 1").groupBy("k").agg(F.collect_list("place").alias("places"))
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = split_words(part.column("text"))
            copied = ~part.column("original").to_numpy(zero_copy_only=False) & (words.counts >= WINDOW)
            gone = _marked(part, words, "places", 0, WINDOW - 1) | copied[words.owner()]
            n_removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            kept = cut_texts(words, gone, keep_layout)
            yield _rows(row=part.column("row"), n_words=words.counts, n_removed=n_removed, kept=kept)

    schema = T.StructType([documents.schema["row"], *T.StructType.fromDDL("n_words long, n_removed long, kept string")])
    return documents.join(removed, "k", "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that every document loses to earlier documents, and a digest of what stays."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
