"""Filter, sort and page the scored player table for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label columns kept out of the review table: they restate the training
# label and would bias a reviewer.
HIDDEN_COLUMNS = ("churned", "churn_likelihood_score", "likely_to_churn")
PAGE_SIZE = 15


def display_name(column: str) -> str:
    """Header shown for a column: underscores as spaces, title case."""
    return column.replace("_", " ").title()


def prediction_page(scored: DataFrame, where: Column | None = None, order_by: list | None = None,
                    page: int = 0, size: int = PAGE_SIZE) -> DataFrame:
    """One page of the scored table.

    Rows are filtered by ``where``, sorted by ``order_by`` with the player id
    as the final tie-break so pages never overlap, and cut to page ``page``
    (0-based) of ``size`` rows. Label columns are hidden and headers
    title-cased.
    """
    df = scored if where is None else scored.where(where)
    order = list(order_by or []) + [F.asc("player_id")]
    shown = [c for c in scored.columns if c not in HIDDEN_COLUMNS]
    paged = df.orderBy(*order).offset(page * size).limit(size).select(*shown)
    return paged.toDF(*[display_name(c) for c in shown])
