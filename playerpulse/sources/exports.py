"""Ticket exports as CSV files far larger than an upload.

Spark's CSV reader splits a large file over many tasks, but takes one column
order for all files that it reads together. So files are read in groups of the
same header: only the first line of each file is looked at beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.text import null_if_token
from playerpulse.functions.timefn import parse_timestamp
from playerpulse.operators.cleaning import clean_plays

# Header names, in lower case without spaces, and the ticket columns they hold.
TICKET_HEADERS = {
    "@timestamp": "event_time", "playerid": "player_id", "price": "stake", "prize": "prize",
    "ticketstatus": "ticket_status", "accesschannel": "access_channel", "game": "game",
}
MONEY = ("stake", "prize")


def _ticket_column(header: str) -> str | None:
    return TICKET_HEADERS.get(header.replace(" ", "").lower())


def read_ticket_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Typed plays from export files with a header each, whatever the order of their columns.

    Fields are quoted where needed, with quotes doubled; a text takes no line breaks. Columns with
    other names are left out. Incomplete rows are dropped as from any ticket export. A file
    without one of the columns is an error.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        headers = spark.read.option("header", True).option("escape", '"').csv(path).columns
        missing = set(TICKET_HEADERS.values()) - {_ticket_column(h) for h in headers}
        if missing:
            raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
        groups.setdefault(tuple(headers), []).append(path)
    tables = [_read_group(spark, headers, files) for headers, files in groups.items()]
    plays = tables[0] if tables else clean_plays(spark.createDataFrame([], "event_time timestamp_ntz, player_id string, stake decimal(18,2), "
                                                                       "prize decimal(18,2), ticket_status string, access_channel string, game string"))
    for table in tables[1:]:
        plays = plays.unionByName(table)
    return plays


def _read_group(spark: SparkSession, headers: tuple[str, ...], paths: list[str]) -> DataFrame:
    names = [_ticket_column(h) or f"other_{i}" for i, h in enumerate(headers)]
    schema = ", ".join(f"{n} string" for n in names)
    # The header is known, so the reader need not compare it with the column names.
    texts = spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("escape", '"').csv(paths)
    values = {n: null_if_token(n) for n in TICKET_HEADERS.values()}
    values["event_time"] = parse_timestamp(values["event_time"])
    values.update({n: values[n].try_cast("decimal(18,2)") for n in MONEY})
    return clean_plays(texts.select(*[v.alias(n) for n, v in values.items()]))
