"""Corpus encoding against the tiktoken library, text by text."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from playerpulse.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _texts():
    rng = random.Random(1)
    pieces = ["word", "Straße", "naïve", "日本語", "don't", "\n", "\t ", "  ", " ", "12345", "<|endoftext|>", "\x00", "é", "\x85", "!?"]
    made = ["".join(rng.choice([" ", ""]) + rng.choice(pieces) for _ in range(rng.randrange(1, 30))) for _ in range(200)]
    return [None, "", " ", "same", "same", "long " * 20_000, "unbroken" * 3000] + made


def _expected(ranks, text):
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_ids_do_not_depend_on_the_order_of_reading(spark, ranks):
    def shuffled(batches):
        for batch in batches:
            yield batch.sample(frac=1)

    texts = list(enumerate(_texts())) + [(None, "no id"), (3, "same id")]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, block int").repartition(3)
    for _ in range(2):
        rows = byte_bpe.encode_documents(docs.mapInPandas(shuffled, docs.schema), ranks, with_decoded=True).collect()
        found = sorted((r["doc_id"] or -1, bytes(r["token_ids"]), bytes(r["decoded"])) for r in rows)
        assert found == sorted((i or -1, _expected(ranks, t), (t or "").encode()) for i, t in texts)


def test_decoding_returns_the_text(spark, ranks):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "doc_id long, text string")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(_texts())}
    assert byte_bpe.encode_documents(docs.limit(0), ranks).collect() == []


def test_documents_leave_before_their_block_was_read_to_its_end():
    # A made-up block of one word with the ids 7 and 8, and texts that repeat it.
    checksum, pack = byte_bpe._checksum({"word": 0}), byte_bpe._pack
    word = {"block": 1, "is_text": False, "checksum": checksum, "doc_id": None, "places": pack([0]), "lengths": pack([2]), "ids": pack([7, 8])}
    text = {"block": 1, "is_text": True, "checksum": checksum, "doc_id": 2**60 + 1, "places": pack([0, 0]), "lengths": None, "ids": None}
    read = []

    def batches():
        for rows in ([word, text], [text, text]):
            read.append(len(rows))
            yield pa.RecordBatch.from_pylist(rows)

    found = byte_bpe._reassemble(batches(), None)
    assert next(found).to_pylist() == [{"doc_id": 2**60 + 1, "n_tokens": 4, "token_ids": np.array([7, 8, 7, 8], "<u4").tobytes()}]
    assert read == [2] and next(found).num_rows == 2
    with pytest.raises(RuntimeError, match="other partitions"):
        list(byte_bpe._reassemble(iter([pa.RecordBatch.from_pylist([word])]), None))
