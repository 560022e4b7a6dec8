"""Time arithmetic and timestamp parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layouts accepted in uploaded files, tried in this order.
LAYOUTS_MONTH_FIRST = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm",
)
LAYOUTS_DAY_FIRST = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "dd/MM/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm",
)


def parse_layout(text: Column, layout: str) -> Column:
    """Timestamp without zone when ``text`` matches ``layout`` exactly, else null.

    Impossible dates such as 31 February give null. Every field of a layout has a
    fixed place, so the text is matched once and its fields are cut out by position.
    """
    pattern = "^" + "".join(r"\d" if c in "yMdHms" else c for c in layout) + "$"

    def field(name: str) -> Column:
        return F.substring(text, layout.index(name) + 1, len(name))

    if layout.startswith("yyyy-MM-dd"):
        iso = field(layout)
    else:
        iso = F.concat(field("yyyy"), F.lit("-"), field("MM"), F.lit("-"), field("dd"), F.lit(" "), field(layout[layout.index("HH"):]))
    return F.when(text.rlike(pattern), iso.try_cast("timestamp_ntz"))


def parse_timestamp(text: Column, day_first: bool = False) -> Column:
    """First matching layout of the trimmed text, month first unless ``day_first``."""
    layouts = LAYOUTS_DAY_FIRST if day_first else LAYOUTS_MONTH_FIRST
    trimmed = F.trim(text)
    return F.coalesce(*[parse_layout(trimmed, layout) for layout in layouts])


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.timestamp_diff("DAY", start, end)


def week_monday(d: Column) -> Column:
    """The Monday of the Monday-to-Sunday week containing date ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def week_label(d: Column) -> Column:
    """``yyyy-MM-dd/yyyy-MM-dd`` label of the week containing date ``d``."""
    monday = week_monday(d)
    return F.concat(F.date_format(monday, "yyyy-MM-dd"), F.lit("/"),
                    F.date_format(F.date_add(monday, 6), "yyyy-MM-dd"))
