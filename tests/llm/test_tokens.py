"""Packed sequences and token shards hold exactly the tokenizer's ids."""

import os
import zlib

import numpy as np
import pytest

from tradescope.llm import token_shards
from tradescope.llm.packing import pack_documents, plan_packs
from tradescope.llm.token_shards import decode_shard, read_documents, write_shards
from tradescope.llm.tokens import read_definition

TEXTS = [None, "", " \n", "It's a test. <|endoftext|> done", "Σας ÉÈ “x”. don't 12ab", "a\x1cb c", "word " * 5000, "#" * 3000,
         *(f"some text number {k} with a few more words" for k in range(40))]


@pytest.fixture(scope="module")
def expected():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(read_definition(os.environ["TOKENIZER_DIR"]))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def check(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def table(spark):
    return spark.createDataFrame([(len(TEXTS) - k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, start int")


def test_packing(spark, expected):
    rows = pack_documents(table(spark), read_definition(os.environ["TOKENIZER_DIR"])).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids, at = [*expected[len(TEXTS) - doc], 1], 0
        for piece in pieces.itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            assert piece.ids_crc32 == check(ids[at:at + piece.length])
            at += piece.length
        assert at == len(ids)
    assert rows.doc_id.nunique() == len(TEXTS)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 2048
    assert pack_documents(table(spark).limit(0), read_definition(os.environ["TOKENIZER_DIR"])).count() == 0


def test_plan_uses_every_piece_once():
    histogram = {2048: 3, 1500: 7, 600: 9, 500: 20, 3: 400, 1: 5000}
    packs, placed = plan_packs(histogram, 2048), dict.fromkeys(histogram, 0)
    for count, lengths in packs:
        assert sum(lengths) <= 2048
        for length in lengths:
            placed[length] += count
    assert placed == histogram


def test_shards(spark, expected, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_TOKENS", 2000)
    shards = write_shards(table(spark), read_definition(os.environ["TOKENIZER_DIR"]))
    start = 0
    for row in sorted(read_documents(shards).collect(), key=lambda r: r.doc_id):
        ids = [*expected[len(TEXTS) - row.doc_id], 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), check(ids))
        start += len(ids)
    damaged = shards.where("n_tokens > 1000").first().asDict()
    damaged["block_checks"] = [damaged["block_checks"][0] ^ 1, *damaged["block_checks"][1:]]
    with pytest.raises(ValueError):
        decode_shard(damaged)


def test_blocks_decode_apart():
    ids = np.random.default_rng(1).zipf(1.3, 1_200_000).clip(max=40_000).astype("<u4")
    shard = token_shards.encode_shard(0, 0, [1], np.array([len(ids)]), ids)
    assert len(shard["block_tokens"]) == 3
    assert np.array_equal(decode_shard(shard), ids)
    assert np.array_equal(decode_shard(shard, range(1, 2)), ids[token_shards.BLOCK_TOKENS:2 * token_shards.BLOCK_TOKENS])
