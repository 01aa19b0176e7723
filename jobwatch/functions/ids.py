"""Job identifiers.

The scheduler writes job ids as GUID strings whose letter case differs from
table to table, so every join compares them lower-cased and every output
carries the lower-cased form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def norm_id(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(col)
