"""Text cleaning, typing and hashing expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for NULL, empty or all-space text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def not_blank(c) -> Column:
    """True for text with at least one non-space character."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != "")


def blank_to_null(c) -> Column:
    """Empty or all-space text becomes NULL; other text is kept as is."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def try_int(c) -> Column:
    """Text to INT: NULL for blank text or anything that is not a decimal
    integer within INT range."""
    c = _col(c)
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def to_int_strict(c) -> Column:
    """Text user IDs to INT: blank is NULL, and anything else that is not an
    INT raises (ANSI cast)."""
    c = _col(c)
    return F.when(F.trim(c) != "", F.trim(c).cast("int"))


def hash_key(session_id, start_time) -> Column:
    """Lower-case hexadecimal MD5 of the session ID's decimal text followed by
    the start time written yyyy-MM-dd HH:mm:ss; NULL if either part is NULL."""
    return F.md5(
        F.concat(_col(session_id).cast("string"), F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss"))
    )


def spelling_key(col: str) -> Column:
    """Text without differences of case, white space or accent encoding:
    composed, in upper case, each run of white space as one space, none at the
    ends.  Spark has no function for Unicode normal forms, so this one runs on
    Arrow batches; apply it to distinct names."""

    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", t).upper().split())), na_action="ignore")

    return key(F.col(col))
