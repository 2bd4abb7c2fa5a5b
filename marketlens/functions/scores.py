"""Review scores arrive as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_score(raw: Column | str) -> Column:
    """Integer value of a score text, or null.

    The text counts when, with leading and trailing white space removed, it is a
    whole decimal number (an optional sign and digits).  Anything else, such as
    ``n/a``, ``abc``, ``NULL``, ``4 estrelas`` or empty text, gives null rather
    than an error.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))
