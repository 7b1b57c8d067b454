"""Hashed surrogate keys for the star schema.

A key is the lower-case hex MD5 of its fields' texts joined by ``-``: integers in plain
digits, dates as ``yyyy-MM-dd``, NULL replaced by a fixed marker so that keys stay defined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmart.config import SURROGATE_NULL_MARKER


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(SURROGATE_NULL_MARKER))


def surrogate_key(*cols: Column) -> Column:
    return F.md5(F.concat_ws("-", *[_text(c) for c in cols]))


def date_key(day: Column) -> Column:
    """Key of a calendar day: MD5 of its ``yyyy-MM-dd`` text."""
    return F.md5(day.cast("string"))
