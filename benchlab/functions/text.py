"""Text cleaning expressions, all JVM-side and codegen-friendly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space: spaces, tabs, carriage returns, line feeds, form feeds.
_EDGE_SPACE = r"^\s+|\s+$"

ATTACK = "attack"
NORMAL = "normal"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space, including tabs and carriage returns."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_label_text(col: Column | str = "label") -> Column:
    """Trim, lower-case and drop one trailing dot: ' Attack.' -> 'attack'."""
    return F.regexp_replace(F.lower(strip_ws(col)), r"\.$", "")


def label_int(col: Column | str = "label") -> Column:
    """attack -> 1, normal -> 0, anything else (null, '', '?', 'unknown') -> null."""
    cleaned = clean_label_text(col)
    return (F.when(cleaned == F.lit(ATTACK), F.lit(1))
            .when(cleaned == F.lit(NORMAL), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def norm_category(col: Column | str, missing: str = "unknown") -> Column:
    """Trim and lower-case a category; null becomes ``missing``."""
    return F.coalesce(F.lower(strip_ws(col)), F.lit(missing))
