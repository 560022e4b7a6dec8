"""A minimal perfect hash: distinct 64-bit keys to the numbers from 0 to their count less one.

Keys are dealt into shards, so that Spark can build every shard in a task of
its own. Within a shard, each level is a bit table of twice the keys left. A key
that has its place there alone is settled and sets the bit; the others go on to
the next level. A key's number is the number of bits set before its own. That
takes about four bits a key. Keys that were never put in may get any
number, so a lookup compares the key stored under it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_KEYS = 100_000
WORD_BITS = 64


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = (keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _level_bits(keys: int) -> int:
    return -(-2 * keys // WORD_BITS) * WORD_BITS


def build_shard(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(bits per level, packed bits, keys in the order of their numbers) of distinct keys."""
    sizes, bits, order, left = [], [], [], keys
    while len(left):
        place = (_mixed(left, len(sizes)) % np.uint64(_level_bits(len(left)))).astype(np.int64)
        alone = np.bincount(place, minlength=_level_bits(len(left))) == 1
        settled = alone[place]
        order.append(left[settled][np.argsort(place[settled])])
        sizes.append(len(alone))
        bits.append(np.packbits(alone, bitorder="little"))
        left = left[~settled]
    empty = np.zeros(0, np.uint64)
    return sizes, np.concatenate([empty.view(np.uint8), *bits]), np.concatenate([empty, *order])


@dataclass(frozen=True)
class PerfectHash:
    """Bit tables of all shards, one after the other."""

    starts: np.ndarray  # (level, shard): first bit
    sizes: np.ndarray  # (level, shard): number of bits, 0 beyond a shard's last level
    words: np.ndarray
    ranks: np.ndarray  # bits set before each word
    keys: np.ndarray  # by number

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, -1 for keys that are not in the table."""
        out = np.full(len(keys), -1, np.int64)
        if not len(self.keys):
            return out
        shard = (keys % np.uint64(self.sizes.shape[1])).astype(np.int64)
        todo = np.arange(len(keys))
        for level in range(len(self.sizes)):
            size = self.sizes[level, shard[todo]]
            todo, size = todo[size > 0], size[size > 0]
            at = self.starts[level, shard[todo]] + (_mixed(keys[todo], level) % size.astype(np.uint64)).astype(np.int64)
            word, bit = self.words[at // WORD_BITS], (at % WORD_BITS).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[todo[found]] = (self.ranks[at // WORD_BITS] + before)[found]
            todo = todo[~found]
        known = out >= 0
        out[known] = np.where(self.keys[out[known]] == keys[known], out[known], -1)
        return out


def build(keys: DataFrame, count: int) -> PerfectHash:
    """Build the hash of a column ``key`` of ``count`` distinct non-negative longs, a task per shard.

    The driver receives all keys, so the caller bounds their count.
    """
    shards = max(1, math.ceil(count / SHARD_KEYS))

    def shard(group: pd.DataFrame) -> pd.DataFrame:
        sizes, bits, order = build_shard(group["key"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "sizes": [sizes], "bits": [bits.tobytes()], "keys": [order.tobytes()]})

    built = keys.withColumn("shard", (F.col("key") % shards).cast("int")).groupBy("shard").applyInPandas(
        shard, "shard int, sizes array<int>, bits binary, keys binary").collect()
    return assemble(((r["shard"], r["sizes"], r["bits"], r["keys"]) for r in built), shards)


def assemble(built: Iterator[tuple[int, list[int], bytes, bytes]], shards: int) -> PerfectHash:
    parts = sorted(built)
    starts, sizes = np.zeros((2, max((len(p[1]) for p in parts), default=0), shards), np.int64)
    at = 0
    for shard, levels, _, _ in parts:
        sizes[:len(levels), shard] = levels
        starts[:len(levels), shard] = at + np.cumsum([0, *levels[:-1]])
        at += sum(levels)
    words = np.frombuffer(b"".join(p[2] for p in parts), np.uint64)
    ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
    return PerfectHash(starts, sizes, words, ranks, np.frombuffer(b"".join(p[3] for p in parts), np.uint64))
