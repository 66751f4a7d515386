"""Tokens against the tiktoken library, and exact round trips."""

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken

from belated.llm.bpe import Tokenizer, decode_tokens, encode_texts, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_same_tokens_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    r = random.Random(2)
    texts = [None, "", " ", "'s", "a's b'reb 'll", "<|endoftext|>", "z" * 30000, "w " * 30000]
    texts += ["".join(r.choice("  aasrelvtmd'''!?12é\n\t　漢😀") for _ in range(r.randrange(0, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = {r.doc_id: r for r in decode_tokens(encode_texts(docs, path)).collect()}
    for i, text in enumerate(texts):
        ids = np.frombuffer(rows[i].token_ids, "<u4").tolist()
        assert ids == known.encode_ordinary(text or "") and rows[i].n_tokens == len(ids)
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert decode_tokens(encode_texts(docs.limit(0))).count() == 0


def test_long_words_made_to_share_a_hash():
    tokens = Tokenizer({bytes([b]): b for b in range(256)})
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))  # made up for the test: sums of powers cancel out
    two = one.translate({97: "b", 98: "a"})
    for text, ids in zip((one, two), tokens.encode(pa.array([one, two]))):
        assert tokens.decode(ids) == text.encode()
