"""Column expressions for cleaning text values and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic
# space. Spark's one-argument trim() removes only the space character.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a DuckDB string expression, for reference SQL.
UNICODE_WHITESPACE_SQL = " || ".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE)

# Text that counts as a missing value in an uploaded CSV field, compared
# exactly after quotes are removed.
NULL_TOKENS = (
    "", "N/A", "n/a", "NA", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Game value that stands for a missing or empty game name.
MISSING_GAME = "NAN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def quoted(name: str) -> str:
    """A column name as a reference, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def clean_player_id(c: Column | str) -> Column:
    """Player id without surrounding whitespace; null when nothing is left."""
    stripped = strip_whitespace(c)
    return F.when(stripped != "", stripped)


def clean_game(c: Column | str) -> Column:
    """Game code stripped and upper-cased by Unicode rules.

    A null or empty name becomes ``NAN``; a name of only whitespace becomes
    the empty string. No Unicode normalisation is applied, so composed and
    decomposed spellings stay different games.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(MISSING_GAME)).otherwise(F.upper(strip_whitespace(c)))


def null_if_token(c: Column | str) -> Column:
    """Null when the value is one of the CSV null tokens, else the value."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def normalize_header(c: Column | str) -> Column:
    """Header name as the cleaners expect it.

    Surrounding whitespace removed, lower-cased, every space deleted and
    ``@timestamp`` spelled ``timestamp``; underscores stay. Repeats within
    one file are numbered separately (see ``sources.uploads``).
    """
    lowered = F.lower(strip_whitespace(c))
    return F.replace(F.replace(lowered, F.lit(" "), F.lit("")), F.lit("@timestamp"), F.lit("timestamp"))
