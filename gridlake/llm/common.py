"""Small helpers that several corpus operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.operators.components import attach, connected_components, materialize

__all__ = ["ascii_lower", "attach", "connected_components", "free_name", "materialize", "words"]

#: White space is the ASCII set: space, tab, line feed, vertical tab, form
#: feed and carriage return.  Words are the runs between them.
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` as an array; none for null, empty or blank text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores at its end as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
