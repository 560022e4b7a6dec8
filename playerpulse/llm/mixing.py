"""Mixing sources to target weights by entropy balancing.

The mix may repeat or leave out documents, but each source must contribute a
target number of words. Among all word rates that meet the targets, the ones
closest to the corpus in relative entropy are an exponential tilt:
``rate = exp(multiplier of the document's source)``. The multipliers solve a
convex dual problem. Its gradient and curvature need only the words per
source, which Spark sums once; each Newton step then runs over the table of
sources.

Rates become whole copies by size class: a source's documents of equal length
share their copies, and what rounding leaves over is carried to the next
shorter length. A source therefore misses its target by about half its
shortest document. One task walks a source's distinct lengths, which grow
with the square root of its words, never its documents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.llm.tables import WORD, numbered
from playerpulse.session import materialize

SHARES = (5, 2, 1)
MIX_SHARE = 1.5
MOST_REPEATS = 2
ROWS_PER_BUCKET = 200_000
TOLERANCE = 1e-12
MOST_STEPS = 200


def count_words(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, shares=SHARES, mix_share: float = MIX_SHARE,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words and target words per source.

    Sources in code-point order, null last, take the shares in turn. No target
    exceeds ``most_repeats`` times the source's words; the excess goes to the
    other sources by share. Equivalently, sources are filled in the order in
    which they reach their limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    share = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), (turn % len(shares) + 1).cast("int"))
    limit = F.col("source_size") * float(most_repeats)
    by_limit = Window.orderBy(F.col("limit") / F.col("share"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.lit(mix_share) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("share").over(after))
    filled = (sources.withColumn("share", share).withColumn("limit", limit).withColumn("level", level)
              .withColumn("free", F.col("level") * F.col("share") < F.col("limit")))
    # The first source that stays below its limit fixes the level of all after it.
    common = F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, 0))
    return filled.select("source", "source_size", F.coalesce(F.least(common * F.col("share"), F.col("limit")), F.col("limit")).alias("target"))


def solve_rates(targets: DataFrame) -> DataFrame:
    """Add ``rate``, the exponential tilt that meets each source's target, by Newton steps on the dual."""
    state = materialize(targets).withColumn("multiplier", F.lit(0.0))
    mixed = F.col("source_size") * F.exp("multiplier")
    for _ in range(MOST_STEPS):
        gap = state.where("source_size > 0").agg(F.max(F.abs(mixed / F.col("target") - 1))).first()[0]
        if gap is None or gap <= TOLERANCE:
            break
        # Gradient over curvature; both are sums of words times rate.
        step = (F.col("target") - mixed) / mixed
        state = materialize(state.withColumn("multiplier", F.when(F.col("source_size") > 0, F.col("multiplier") + step).otherwise(F.lit(0.0))))
    return state.withColumn("rate", F.exp("multiplier")).drop("multiplier")


def _round_by_length(classes: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each length of one source, longest first, carrying the words left over."""
    classes = classes.sort_values("size", ascending=False)
    owed, copies = 0.0, []
    for size, docs, rate, most in zip(classes["size"], classes["docs"], classes["rate"], classes["most"]):
        owed += rate * size * docs
        taken = int(min(max(round(owed / size), 0), most * docs))
        owed -= taken * size
        copies.append(taken)
    return classes.assign(copies=copies)[["source", "size", "docs", "copies"]]


def mix_sources(sized: DataFrame, shares=SHARES, mix_share: float = MIX_SHARE,
                most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add source_size, target and copies to a table that has doc_id, source and size.

    ``copies`` says how often the mix takes the document, at most
    ``most_repeats`` times. Which documents of equal source and length get the
    odd copy depends on their ids alone, so reruns agree. Documents without
    words add nothing to a target and stay once. Other columns pass through.
    """
    rates = materialize(solve_rates(source_targets(sized, shares, mix_share, most_repeats)))
    total = sized.count()
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    placed = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    worded = placed.where("size > 0")
    counts = materialize(worded.groupBy("source", "size", "bucket").agg(F.count("*").alias("bucket_docs")))
    classes = counts.groupBy("source", "size").agg(F.sum("bucket_docs").alias("docs"))
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    rated = classes.join(rates, same_source(classes, rates)).select(
        classes["source"], "size", "docs", "rate", F.lit(most_repeats).alias("most"))
    rounded = rated.groupBy("source").applyInPandas(_round_by_length, "source string, size long, docs long, copies long")
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("bucket_docs").over(earlier), F.lit(0)))
    plan = materialize(offsets.alias("o").join(
        rounded.alias("r"), F.col("o.source").eqNullSafe(F.col("r.source")) & (F.col("o.size") == F.col("r.size")))
        .join(rates.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .select(F.col("o.source").alias("p_source"), F.col("o.size").alias("p_size"), F.col("bucket").alias("p_bucket"),
                "offset", "docs", "copies"))
    turn = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    ranked = worded.withColumn("turn", turn)
    joined = ranked.join(plan, ranked["source"].eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size"))
                         & (F.col("bucket") == F.col("p_bucket")))
    extra = (F.col("offset") + F.col("turn") <= F.col("copies") % F.col("docs")).cast("long")
    own = list(sized.columns)
    taken = joined.withColumn("copies", F.floor(F.col("copies") / F.col("docs")).cast("long") + extra).select(*own, "copies")
    every = taken.unionByName(placed.where("size = 0").select(*own, F.lit(1).cast("long").alias("copies")))
    totals = rates.select(F.col("source").alias("t_source"), "source_size", "target")
    return every.join(totals, every["source"].eqNullSafe(F.col("t_source"))).select(*own, "source_size", "target", "copies")


def report_mix(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, size (words), source_size, target (both of its source) and taken (words the mix takes)."""
    sized = materialize(docs.select("doc_id", "source", count_words().alias("size")))
    mixed = mix_sources(sized, **options)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The input's columns, each document repeated or left out as the mix decides."""
    own = [f"in_{i}" for i in range(len(docs.columns))]
    rows = numbered(docs)
    key, body, origin = (F.col(own[docs.columns.index(c)]) for c in (doc_id, text, source))
    sized = rows.withColumns({"doc_id": key, "source": origin, "size": count_words(own[docs.columns.index(text)])})
    mixed = mix_sources(sized, **options).where("copies > 0")
    repeated = mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    return repeated.select(*own).toDF(*docs.columns)
