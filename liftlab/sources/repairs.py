"""Repairing ids and labels of the raw tables.

Collectors and order systems write the same value with different case or outer
spaces. Repair removes the spaces, makes ids and countries upper case and
labels lower case, and turns empty text into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER_CASE = ("user_id", "country")
LOWER_CASE = ("variant", "event_name", "acquisition_channel", "device", "status")


def repaired_text(column: str, value: Column | None = None) -> Column:
    """The repaired value of a text column (or of `value`, by that column's rule)."""
    text = F.trim(F.col(column) if value is None else value)
    return F.nullif(F.upper(text) if column in UPPER_CASE else F.lower(text), F.lit(""))


def repaired_rows(df: DataFrame) -> DataFrame:
    """All columns with ids and labels repaired, and `repaired`: whether that changed the row."""
    texts = [c for c in df.columns if c in UPPER_CASE + LOWER_CASE]
    changed = F.lit(False)
    for c in texts:
        changed = changed | ~repaired_text(c).eqNullSafe(F.col(c))
    return df.select(*[repaired_text(c).alias(c) if c in texts else F.col(c) for c in df.columns], changed.alias("repaired"))
