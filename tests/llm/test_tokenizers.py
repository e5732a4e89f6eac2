"""Token ids and counts against the tokenizer libraries."""

import os
import random

import tiktoken
from tokenizers import Tokenizer

from shelfcut.llm.byte_bpe import BytePairCodec, encode_texts
from shelfcut.llm.byte_level import SPLIT_PATTERN, load_byte_ranks, tokenizer_file
from shelfcut.llm.token_counts import count_tokens


def odd_texts():
    """Runs, rare spaces, long pieces and special strings (made up for the test)."""
    dice = random.Random(3)
    texts = [None, "", " ", "a" * 999, " " * 300 + "x", "the<|endoftext|>  the <|endoftext|>", "\n\n  x \n", "é 日本語 ½ it's", "ab" * 33]
    return texts + ["".join(dice.choice("ab aé!1\n 'st") for _ in range(dice.randrange(200))) for _ in range(200)]


def test_ids_equal_the_library(spark):
    ranks = load_byte_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    assert [ids.tolist() for ids in BytePairCodec(ranks).encode(texts)] == [library.encode_ordinary(t or "") for t in texts]
    frame = spark.createDataFrame(list(enumerate(texts)), "ids long, text string")
    rows = encode_texts(frame, tokenizer_file("byte_bpe_multi_50k.tiktoken"), carry=("ids",)).collect()
    assert {r.row.ids: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_counts_equal_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library, texts = Tokenizer.from_file(path), odd_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(frame, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert count_tokens(frame.where("false"), path).count() == 0
