"""Exact deduplication by most-significant-digit radix partitioning.

Texts are compared without white space. All documents start in one group;
each level splits every group by the next run of bytes, its digit. A
document is finished when it is alone in its group or its text has ended
inside the digit, in which case all texts of its group are equal. Equality is
decided by the bytes themselves, never by a digest.

A level is one aggregation (folded on the map side, so a group of copies
costs one row per task) and one join on (group, digit), whose large
partitions adaptive execution can split. Only documents whose prefix is
shared reach the next level, and digits grow eightfold per level, so a corpus
takes a handful of levels whatever its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.tables import WHITE_SPACE, numbered
from playerpulse.session import materialize

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 8


def _squeezed(column: str):
    return F.translate(F.coalesce(F.col(column), F.lit("")), WHITE_SPACE, "")


def _partitioned(rows: DataFrame, doc_id: str, text: str, first_digit: int) -> DataFrame:
    """Add ``best`` (size and id of the row that stays), ``copies``, ``level`` and ``group``; null for unique texts."""
    state = rows.withColumn("size", F.char_length(F.coalesce(F.col(text), F.lit("")))).withColumn("group", F.lit(0).cast("long"))
    offset, width, finished = 0, first_digit, []
    while True:
        digits = state.withColumn("digit", F.substring(F.encode(_squeezed(text), "UTF-8"), offset + 1, width))
        shared = materialize(
            digits.groupBy("group", "digit")
            .agg(F.count("*").alias("copies"),
                 F.min(F.struct((-F.col("size")).alias("size"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"))).alias("best"))
            .where("copies > 1")
            .withColumn("next_group", F.monotonically_increasing_id()))
        split = digits.join(shared, ["group", "digit"], "left").withColumn("group", F.col("next_group")).drop("next_group")
        open_group = F.col("group").isNotNull() & (F.octet_length("digit") == width)
        finished.append(split.where(~open_group).drop("digit").withColumn("level", F.lit(offset)))
        if shared.where(F.octet_length("digit") == width).isEmpty():
            return reduce(DataFrame.unionByName, finished)
        state = materialize(split.where(open_group).drop("digit", "copies", "best"))
        offset, width = offset + width, width * DIGIT_GROWTH


def find_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      first_digit: int = FIRST_DIGIT_BYTES) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the longest original text stays, then the
    smallest id; rows without an id come last. Null texts count as empty, and
    all empty texts are equal. Input rows that repeat an id and its text are
    one document to this report: each of them says ``kept`` if the document
    stays. ``text_sha256`` describes the text for readers of the report; it
    takes no part in the comparison.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.sha2(_squeezed(text), 256).alias("text_sha256"))
    found = _partitioned(rows, "doc_id", "text", first_digit)
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("best.id"))
    kept = F.col("copies").isNull() | (F.col("doc_id").eqNullSafe(F.col("best.id")) & (F.col("size") == -F.col("best.size")))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
                        kept.alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      first_digit: int = FIRST_DIGIT_BYTES) -> DataFrame:
    """The input rows and columns without exact copies; exactly one row of each group stays."""
    key, body = (f"in_{docs.columns.index(c)}" for c in (doc_id, text))
    found = _partitioned(numbered(docs), key, body, first_digit)
    own = [f"in_{i}" for i in range(len(docs.columns))]
    best = F.col(key).eqNullSafe(F.col("best.id")) & (F.col("size") == -F.col("best.size"))
    unique = found.where("copies IS NULL").select(*own)
    chosen = found.where(F.col("copies").isNotNull() & best).dropDuplicates(["level", "group"]).select(*own)
    return unique.unionByName(chosen).toDF(*docs.columns)
