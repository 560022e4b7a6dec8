"""Byte-level BPE encoding and decoding of a corpus.

Most words of a corpus are repeats, so words travel, not texts. Documents are
read in blocks of a few million characters. Each block's distinct words go
into one global shuffle by word, where every distinct word is encoded once;
the ids return to their blocks, and each document is reassembled from the
positions of its words. A frequent word travels once per block, so no key
grows with the number of its occurrences. Of a block only the words' ids are
held at once; its documents pass by a few at a time.

A word here is a run of white space followed by a run of other characters.
The split pattern never joins a character to white space after it, so
encoding such words one by one gives the ids of the whole text.

Blocks are numbered by partition and order, once for their words and once for
their positions. Each partition is sorted first, so both reads form the same
blocks even if the rows arrive in another order the second time. Should a
source deal its rows to other partitions instead, the blocks' checksums differ
and the job fails rather than return wrong ids.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Every character with Unicode's White_Space property, as \s in the split pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BLOCK_CHARS = 16_000_000
ROWS_PER_BATCH = 1000
# The global vocabulary is encoded in this many slices per shuffle partition, one slice in memory at a time.
SLICES_PER_PARTITION = 8


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a .tiktoken rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _blocks(batches: Iterator[pd.DataFrame], positions: bool):
    """(block number, distinct words in order of appearance, documents with packed positions).

    A block is emptied when the next is asked for, so that only one takes memory.
    """
    number = 0
    index: dict[str, int] = {}
    docs, chars = [], 0
    for batch in batches:
        for partition, doc_id, text in zip(batch["partition"].tolist(), batch["doc_id"], batch["text"]):
            text = text or ""
            words = WORD.findall(text)
            for word in dict.fromkeys(words):
                index.setdefault(word, len(index))
            if positions:
                docs.append((doc_id, _pack([index[w] for w in words])))
            chars += len(text) + 1
            if chars >= BLOCK_CHARS:
                yield (partition << 32) + number, index, docs
                index.clear()
                docs.clear()
                chars, number = 0, number + 1
    if chars:
        yield (partition << 32) + number, index, docs


def _checksum(index: dict[str, int]) -> int:
    return zlib.crc32("\0".join(index).encode())


def _sliced(block: int, index: dict[str, int], slices: int) -> pd.DataFrame:
    """A block's words and their places, packed by the slice of the global vocabulary that they belong to."""
    parts: dict[int, tuple[list[int], list[str]]] = {}
    for word, place in index.items():
        places, words = parts.setdefault(zlib.crc32(word.encode()) % slices, ([], []))
        places.append(place)
        words.append(word)
    checksum = _checksum(index)
    return pd.DataFrame([(part, block, checksum, _pack(places), zlib.compress(json.dumps(words).encode(), 1))
                         for part, (places, words) in parts.items()], columns=["slice", "block", "checksum", "places", "words"])


def _pack(numbers) -> bytes:
    # Bytes of equal significance lie together, as the upper ones are mostly zero.
    return zlib.compress(np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block, index, docs in _blocks(batches, positions=True):
        for at in range(0, len(docs), ROWS_PER_BATCH):
            ids, packed = zip(*docs[at:at + ROWS_PER_BATCH])
            yield pd.DataFrame({"block": block, "checksum": _checksum(index), "doc_id": ids, "positions": packed})


def _token_table(ranks: dict[bytes, int]) -> list[bytes]:
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _decode(ids: bytes, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _WordIds:
    """The ids of a block's words, by the words' places in the block."""

    def __init__(self, rows: list[tuple[int, bytes, bytes, bytes]]):
        # A block of empty texts has no words; its checksum is that of an empty index.
        self.checksums = {row[0] for row in rows} or {_checksum({})}
        places, counts, self.flat = (np.concatenate([np.zeros(0, "<u4"), *[_unpack(row[c]) for row in rows]]) for c in (1, 2, 3))
        self.lengths, self.starts = np.zeros((2, len(places)), np.int64)
        self.lengths[places] = counts
        self.starts[places] = np.cumsum(counts, dtype=np.int64) - counts

    def of(self, positions: bytes) -> bytes:
        at = _unpack(positions)
        n = self.lengths[at]
        return self.flat[np.repeat(self.starts[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())].tobytes()


def _reassemble(batches: Iterator[pa.RecordBatch], table: list[bytes] | None) -> Iterator[pa.RecordBatch]:
    """The documents' ids, and what they decode to if a table is given; each block's words come before its documents."""
    moved = "the documents were dealt to other partitions the second time; write them to a table first"
    current, words, known = None, [], None
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            part, rows, ids = batch.slice(start, ROWS_PER_BATCH), [], []
            columns = (part.column(c).to_pylist() for c in ("block", "is_text", "checksum", "places", "lengths", "ids"))
            for row, (block, is_text, checksum, places, *encoded) in enumerate(zip(*columns)):
                if block != current:
                    if words:
                        raise RuntimeError(moved)
                    current, known = block, None
                if not is_text:
                    words.append((checksum, places, *encoded))
                    continue
                if known is None:
                    known, words = _WordIds(words), []
                if known.checksums != {checksum}:
                    raise RuntimeError(moved)
                rows.append(row)
                ids.append(known.of(places))
            if rows:
                out = {"doc_id": part.column("doc_id").take(pa.array(rows)), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                       "token_ids": pa.array(ids, pa.binary())}
                if table is not None:
                    out["decoded"] = pa.array([_decode(x, table) for x in ids], pa.binary())
                yield pa.RecordBatch.from_pydict(out)
    if words:
        raise RuntimeError(moved)


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], with_decoded: bool = False) -> DataFrame:
    """doc_id, n_tokens and token_ids (little-endian unsigned 32-bit integers) of every row's whole text.

    ``with_decoded`` adds ``decoded``, the bytes that the ids stand for, so that
    a job can prove that nothing was lost.

    Ids equal those of the tiktoken library without special tokens. Null and
    empty texts have no tokens; rows that repeat an id are encoded each.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.spark_partition_id().alias("partition")).sortWithinPartitions("doc_id", "text")
    shared = spark.sparkContext.broadcast(ranks)

    slices = SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, index, _ in _blocks(batches, positions=False):
            yield _sliced(block, index, slices)

    def encode_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        current, known = None, {}
        for batch in batches:
            encoded = []
            for part, packed in zip(batch["slice"], batch["words"]):
                if part != current:
                    current, known = part, {}
                words = json.loads(zlib.decompress(packed))
                for word in words:
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word)
                ids = [known[word] for word in words]
                encoded.append((_pack(list(map(len, ids))), _pack(list(chain.from_iterable(ids)))))
            lengths, ids = zip(*encoded) if encoded else ((), ())
            yield pd.DataFrame({"block": batch["block"], "checksum": batch["checksum"], "places": batch["places"], "lengths": lengths, "ids": ids})

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reassemble(batches, _token_table(shared.value) if with_decoded else None)

    words = texts.mapInPandas(distinct_words, "slice int, block long, checksum long, places binary, words binary")
    encoded = words.repartition("slice").sortWithinPartitions("slice").mapInPandas(
        encode_once, "block long, checksum long, places binary, lengths binary, ids binary")
    placed = texts.mapInPandas(_positions, f"block long, checksum long, doc_id {id_type}, positions binary")
    both = encoded.withColumn("is_text", F.lit(False)).unionByName(
        placed.withColumnRenamed("positions", "places").withColumn("is_text", F.lit(True)), allowMissingColumns=True)
    return both.repartition("block").sortWithinPartitions("block", "is_text").mapInArrow(
        reassemble, f"doc_id {id_type}, n_tokens long, token_ids binary" + ", decoded binary" * with_decoded)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``, by looking every id up in the token-byte table."""
    shared = encoded.sparkSession.sparkContext.broadcast(_token_table(ranks))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(decoded=[_decode(ids, shared.value) for ids in batch["token_ids"]])

    return encoded.mapInPandas(decode, encoded.select("*").schema.add("decoded", "binary"))
