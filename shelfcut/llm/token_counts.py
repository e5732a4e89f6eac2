"""Token counts under a byte-level BPE vocabulary, by merging ragged arrays rank by rank.

Distinct pieces of text are held as one flat symbol array.  Each round finds every
sequence's lowest-ranked pair and merges all its occurrences in that sequence at once;
sequences without a mergeable pair leave with their length as the count.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfcut.llm.byte_level import NO_RANK, PairRanks, Splitter, load_json_merges, tokenizer_file
from shelfcut.llm.rows import map_texts

#: Pieces whose counts a task remembers; beyond it the memory starts afresh.
REMEMBERED = 300_000


def merged_lengths(sequences: list[bytes], symbols: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """Number of symbols left of each byte string once no pair can merge."""
    lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
    out = lengths.copy()
    live = np.flatnonzero(lengths > 1)
    raw = np.frombuffer(b"".join([sequences[i] for i in live]), dtype=np.uint8)
    row, owner = symbols[raw], np.repeat(np.arange(len(live)), lengths[live])
    while len(row) > 1:
        found = pairs.find(row[:-1], row[1:])
        rank = pairs.ranks[found]
        rank[owner[:-1] != owner[1:]] = NO_RANK
        rank = np.append(rank, NO_RANK)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        size = np.diff(np.append(first, len(row)))
        lowest = np.repeat(np.minimum.reduceat(rank, first), size)
        hit = (rank == lowest) & (rank < NO_RANK)
        # In a run like "aaa" the pairs overlap: every other one merges, from the left.
        place = np.arange(len(row))
        opens = hit & ~np.append(False, hit[:-1])
        hit &= (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
        at = np.flatnonzero(hit)
        row[at] = pairs.merged[found[at]]
        stays = np.ones(len(row), dtype=bool)
        stays[at + 1] = False
        np.subtract.at(out, live[owner[at]], 1)
        stays &= lowest < NO_RANK
        row, owner = row[stays], owner[stays]
    return out


class TokenCounter:
    """Counts tokens of texts; equal stretches between spaces are merged once."""

    def __init__(self, symbols: np.ndarray, pairs: PairRanks, special: list[str]):
        self.symbols, self.pairs = symbols, pairs
        self.split = Splitter()
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}

    def learn(self, chunks: list[str]) -> None:
        """Count the tokens of chunks that are not remembered yet."""
        split = list(map(self.split.pieces, chunks))
        pieces = list(set().union(*split))
        counts = merged_lengths([piece.encode() for piece in pieces], self.symbols, self.pairs)
        count = dict(zip(pieces, counts.tolist())).__getitem__
        self.known.update((chunk, sum(map(count, own))) for chunk, own in zip(chunks, split))

    def chunks(self, text: str) -> tuple[list[str], int]:
        """Chunks that merge separately, and the number of special strings between them."""
        parts = [text] if self.special is None or not self.special.search(text) else self.special.split(text)
        out = []
        for part in parts:
            first, *others = self.split.chunks(part)
            out += [first, *map(" ".__add__, others)]
        return out, len(parts) - 1

    def __call__(self, texts: pa.Array) -> list:
        split = [self.chunks(text or "") for text in texts.to_pylist()]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := list(set().union(*(chunks for chunks, _ in split)) - self.known.keys()):
            self.learn(new)
        count = self.known.__getitem__
        sizes = pc.binary_length(texts.cast(pa.binary())).fill_null(0).cast(pa.int64())
        return [sizes, np.array([sum(map(count, chunks)) + extra for chunks, extra in split], dtype=np.int64)]


@lru_cache(maxsize=1)
def shared_counter(vocabulary: Broadcast) -> TokenCounter:
    """The counter of a Python worker, which keeps what it has learnt from task to task."""
    return TokenCounter(*vocabulary.value)


def count_tokens(frame: DataFrame, tokenizer: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return ``row`` (the carried columns), ``n_bytes`` and ``n_tokens`` of every text.

    ``tokenizer`` is a byte-level BPE JSON file that the session's driver can read.
    A null or empty text has no bytes and no tokens; special strings inside a text are
    one token each.  Each row is counted on its own, so repeated rows stay.
    """
    symbols, pairs, special = load_json_merges(tokenizer)
    shared = frame.sparkSession.sparkContext.broadcast((symbols, pairs, special))
    return map_texts(frame, text, carry, "n_bytes long, n_tokens long", lambda: shared_counter(shared))


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counts = count_tokens(documents, tokenizer_file("byte_bpe_50k.json"))
    return counts.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
