"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

Each piece of text keeps its bytes at fixed positions.  The leaves of a segment tree
hold the rank of the pair that begins at each live position, and its root the lowest
rank, leftmost on ties.  A merge changes two leaves: the merged token's own pair and
the pair of its left neighbour, each a logarithmic update.  Pieces of similar length
share one array of trees, so a step advances all of them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfcut.llm.byte_level import NO_RANK, PairRanks, Splitter, load_byte_ranks, rank_pairs, tokenizer_file
from shelfcut.llm.rows import map_texts

#: Pieces whose tokens a task remembers; beyond it the memory starts afresh.
REMEMBERED = 200_000
#: Longer pieces get a tree each: numpy calls cost more than they save there.
SHARED_LENGTH = 64


def encode_together(pieces: list[bytes], symbols: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """Token ids (as 32-bit bytes) of pieces of at most ``SHARED_LENGTH`` bytes, all advanced step by step."""
    n, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64, len(pieces))
    width = 1 << max(1, int(lengths.max() - 1).bit_length())
    token = np.full((n, width + 1), -1, dtype=np.int64)
    inside = np.arange(width) < lengths[:, None]
    token[:, :width][inside] = symbols[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))  # next live position
    before = np.tile(np.arange(-1, width), (n, 1))  # and the one before
    # A node holds rank * width + position, so the smallest value is the leftmost lowest rank.
    none = NO_RANK * width
    tree = np.full((n, 2 * width), none, dtype=np.int64)
    rank = pairs.ranks[pairs.find(token[:, :-1].ravel(), token[:, 1:].ravel())]
    tree[:, width:] = rank.reshape(n, width) * width + np.arange(width)
    level = width
    while level > 1:
        level //= 2
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
    nodes, token, after, before = tree.ravel(), token.ravel(), after.ravel(), before.ravel()
    rows = np.arange(n)
    while True:
        rows = rows[nodes[rows * 2 * width + 1] < none]
        if not len(rows):
            break
        best, row = nodes[rows * 2 * width + 1], rows * (width + 1)
        at = best % width
        gone = after[row + at]
        following = after[row + gone]
        token[row + at] = best // width  # a rank is the merged token's id
        token[row + gone] = -1
        after[row + at] = following
        before[row + following] = at
        left = before[row + at]
        led = np.flatnonzero(left >= 0)
        # Two pairs are new, one is gone: set their leaves, then renew the nodes above all three.
        tops = np.concatenate([rows, rows[led]]) * 2 * width
        places = np.concatenate([at, left[led]])
        cells = np.concatenate([row, row[led]])
        leaves = pairs.ranks[pairs.find(token[cells + places], token[cells + after[cells + places]])] * width + places
        nodes[rows * 2 * width + width + gone] = none
        nodes[tops + width + places] = leaves
        tops, places = np.concatenate([tops, rows * 2 * width]), np.concatenate([places, gone]) + width
        while places[0] > 1:
            places //= 2
            below = tops + 2 * places
            nodes[tops + places] = np.minimum(nodes[below], nodes[below + 1])
    token = token.reshape(n, width + 1)
    live = token >= 0
    ids, ends = token[live].astype(np.int32).tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


def encode_alone(piece: bytes, symbols: np.ndarray, ranks: dict[bytes, int]) -> bytes:
    """Token ids (as 32-bit bytes) of one long piece, with one tree."""
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    token = [*symbols[np.frombuffer(piece, dtype=np.uint8)].tolist(), -1]
    after, before = [*range(1, n + 1), n], list(range(-1, n))
    nothing = (int(NO_RANK), 0)
    tree = [nothing] * (2 * width)

    def leaf(i: int) -> tuple[int, int]:
        rank = ranks.get(piece[i : after[after[i]]]) if after[i] < n else None
        return nothing if rank is None else (rank, i)

    tree[width : width + n] = map(leaf, range(n))
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(i: int, value: tuple[int, int]) -> None:
        node = width + i
        tree[node] = value
        while node > 1:
            node //= 2
            lowest = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == lowest:
                break
            tree[node] = lowest

    while tree[1] != nothing:
        rank, i = tree[1]
        gone = after[i]
        token[i], token[gone] = rank, -1
        after[i] = after[gone]
        if after[i] < n:
            before[after[i]] = i
        put(gone, nothing)
        put(i, leaf(i))
        if before[i] >= 0:
            put(before[i], leaf(before[i]))
    return np.array([t for t in token if t >= 0], dtype=np.int32).tobytes()


class BytePairCodec:
    """Encodes texts to token ids and decodes ids to bytes; equal stretches between spaces are encoded once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pairs = PairRanks(rank_pairs(ranks))
        self.symbols = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = Splitter()
        self.known: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Token ids of pieces; a piece that is a token itself is not merged."""
        out: dict[str, bytes] = {}
        groups: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                out[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > SHARED_LENGTH:
                out[piece] = encode_alone(raw, self.symbols, self.ranks)
            else:
                groups.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for group in groups.values():
            names, raws = zip(*group)
            out.update(zip(names, encode_together(raws, self.symbols, self.pairs)))
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = []
        for text in texts:
            first, *others = self.split.chunks(text or "")
            split.append([first, *map(" ".__add__, others)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*split) - self.known.keys())
        pieces = list(map(self.split.pieces, new))
        ids = self.encode_pieces(list(set().union(*pieces))).__getitem__
        self.known.update((chunk, b"".join(map(ids, own))) for chunk, own in zip(new, pieces))
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, chunks)), dtype=np.int32) for chunks in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def shared_codec(ranks: Broadcast) -> BytePairCodec:
    """The codec of a Python worker, which keeps what it has learnt from task to task."""
    return BytePairCodec(ranks.value)


def encode_texts(frame: DataFrame, rank_file: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return ``row`` (the carried columns), the token ``ids`` of every text and their ``decoded`` bytes.

    ``rank_file`` lists base64 tokens with their ranks and is read by the session's
    driver.  A null or empty text has no ids.  Each row is encoded on its own, so
    repeated rows stay.
    """
    shared = frame.sparkSession.sparkContext.broadcast(load_byte_ranks(rank_file))

    def prepare():
        codec = shared_codec(shared)

        def work(texts: pa.Array) -> list:
            ids = codec.encode(texts.to_pylist())
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            return [pa.ListArray.from_arrays(offsets, flat), pa.array(map(codec.decode, ids), pa.binary())]

        return work

    return map_texts(frame, text, carry, "ids array<int>, decoded binary", prepare)


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes they decode to."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    encoded = encode_texts(documents, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "row.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
