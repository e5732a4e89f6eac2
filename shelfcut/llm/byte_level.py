"""What byte-level BPE tokenizers share: the split pattern, vocabulary files and pair ranks."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np
import regex

#: Splits a text into the pieces inside which bytes may merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.int64(1) << 40


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in JSON vocabularies.

    Bytes that print as Latin-1 stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PairRanks:
    """Rank and merged symbol of every pair of symbols that may merge, in a hash table of arrays."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]]):
        keys = np.array([a << 32 | b for a, b in pairs], dtype=np.int64)
        values = np.array([*pairs.values(), (NO_RANK, -1)], dtype=np.int64)
        self.ranks, self.merged = values[:, 0].copy(), values[:, 1].copy()
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.places = np.full(1 << self.bits, len(keys), dtype=np.int64)
        todo, slot = np.arange(len(keys)), self._slot(keys)
        while len(todo):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[todo[free]]
            won = self.keys[slot] == keys[todo]
            self.places[slot[won]] = todo[won]
            todo, slot = todo[~won], (slot[~won] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in ``ranks`` and ``merged`` of each pair; the last place is that of pairs that can't merge."""
        wanted = left << 32 | right
        slot = self._slot(wanted)
        seen, out = self.keys[slot], self.places[slot]
        other = np.flatnonzero((seen != wanted) & (seen != -1))
        out[seen != wanted] = len(self.ranks) - 1
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.keys)
            seen = self.keys[slot[other]]
            found = other[seen == wanted[other]]
            out[found] = self.places[slot[found]]
            other = other[(seen != wanted[other]) & (seen != -1)]
        return out


def load_json_merges(path: str) -> tuple[np.ndarray, PairRanks, list[str]]:
    """Symbol of each byte, ranked merges and added special strings of a tokenizer JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab = spec["model"]["vocab"]
    symbols = np.zeros(256, dtype=np.int64)
    for character, byte in byte_characters().items():
        symbols[byte] = vocab[character]
    pairs = {}
    for rank, merge in enumerate(spec["model"]["merges"]):
        a, b = merge.split(" ") if isinstance(merge, str) else merge
        pairs[vocab[a], vocab[b]] = rank, vocab[a + b]
    return symbols, PairRanks(pairs), [t["content"] for t in spec["added_tokens"]]


def load_byte_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file of base64 lines."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def rank_pairs(ranks: dict[bytes, int]) -> dict[tuple[int, int], tuple[int, int]]:
    """Every way to join two tokens into a third, which is then both rank and symbol."""
    return {
        (ranks[token[:cut]], ranks[token[cut:]]): (rank, rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }


class Splitter:
    """Splits texts into chunks that hold whole pieces, and chunks into pieces.

    A space before a character that is no white space always opens a piece, so texts
    are cut there first: that is quick, and most chunks occur again and again.
    """

    def __init__(self):
        self.piece = regex.compile(SPLIT_PATTERN)
        self.loose = re.compile(r" (?=\s|$)")

    def chunks(self, text: str) -> list[str]:
        """Chunks of a text; those after the first lack the space that opens them."""
        if self.loose.search(text):
            # White space that stands together may belong to one piece: keep it with what it follows.
            return regex.split(r" (?=\S)", text)
        return text.split(" ")

    def pieces(self, chunk: str) -> list[str]:
        if chunk.removeprefix(" ").isalpha():
            return [chunk]
        return self.piece.findall(chunk)
