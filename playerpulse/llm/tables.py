"""Readers and text rules shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.session import join_path

# The six ASCII white-space characters; every other character is part of a word.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def whole_text(column: str = "text") -> Column:
    """The text, null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def numbered(docs: DataFrame) -> DataFrame:
    """Input columns renamed by position, so that no name can clash with an operator's own."""
    return docs.toDF(*[f"in_{i}" for i in range(len(docs.columns))])
