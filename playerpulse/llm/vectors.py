"""Sums of dense vectors over all tasks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 1 << 16


def slices(vector: np.ndarray) -> pd.DataFrame:
    """Rows (slice, vector) of a task's vector; slices of zeros alone are left out."""
    cut = {at // SLICE: vector[at:at + SLICE] for at in range(0, len(vector), SLICE)}
    kept = {k: part.tobytes() for k, part in cut.items() if part.any()}
    return pd.DataFrame({"slice": list(kept), "vector": list(kept.values())})


def tree_sum(parts: DataFrame, dtype: str) -> DataFrame:
    """One row (slice, vector) per slice, summed in two levels so that no task reads the vectors of all others."""
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(v, dtype) for v in group["vector"]], axis=0, dtype=dtype)
        return pd.DataFrame({"slice": group["slice"].iloc[:1], "vector": [total.tobytes()]})

    branches = math.isqrt(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    near = parts.withColumn("branch", F.spark_partition_id() % branches)
    schema = "slice int, vector binary"
    return near.groupBy("slice", "branch").applyInPandas(add, schema).groupBy("slice").applyInPandas(add, schema)


def joined(total: DataFrame, size: int, dtype: str) -> np.ndarray:
    """The whole vector of ``size`` numbers on the driver; the caller bounds the size."""
    out = np.zeros(size, dtype)
    for row in total.collect():
        at = row["slice"] * SLICE
        part = np.frombuffer(row["vector"], dtype)
        out[at:at + len(part)] = part
    return out
