"""The column-kind sidecar: one '<name>: continuous.' or '<name>: symbolic.'
line per feature, in table order, with no line for the label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from benchlab.functions.text import strip_ws

CONTINUOUS = "continuous"
SYMBOLIC = "symbolic"


def sidecar_roles(schema_lines: DataFrame, label: str = "label") -> DataFrame:
    """Parse sidecar lines into (ordinal, name, kind), plus a final label row.

    Lines are trimmed (carriage returns included) and empty ones skipped; an
    unknown kind raises an error when the rows are computed. The sidecar has
    one line per column, so its size is fixed by the table's width.
    """
    lines = (schema_lines
             .select("line_no", strip_ws("line").alias("text"))
             .where(F.col("text") != ""))
    name = strip_ws(F.regexp_extract("text", r"^([^:]*):", 1))
    kind = F.lower(F.regexp_replace(strip_ws(F.regexp_extract("text", r"^[^:]*:(.*)$", 1)), r"\.$", ""))
    checked = F.when(kind.isin(CONTINUOUS, SYMBOLIC), kind).otherwise(
        F.raise_error(F.concat(F.lit("unknown column kind in sidecar line: "), F.col("text"))))
    features = lines.select(
        (F.row_number().over(Window.orderBy("line_no")) - 1).cast("int").alias("ordinal"),
        name.alias("name"), checked.cast("string").alias("kind"))
    n = features.agg(F.count("*").cast("int").alias("ordinal"))
    label_row = n.select("ordinal", F.lit(label).alias("name"), F.lit(SYMBOLIC).alias("kind"))
    return features.unionByName(label_row)


@dataclass(frozen=True)
class Roles:
    """Feature names in order and which of them are categorical."""

    features: tuple[str, ...]
    symbolic: tuple[str, ...]
    label: str = "label"

    @property
    def continuous(self) -> tuple[str, ...]:
        return tuple(f for f in self.features if f not in self.symbolic)


def collect_roles(roles_df: DataFrame, label: str = "label") -> Roles:
    """Bring the (width-bounded) role table to the Spark driver to plan stages."""
    rows = sorted(roles_df.collect(), key=lambda r: r["ordinal"])
    feats = [r["name"] for r in rows if r["name"] != label]
    sym = [r["name"] for r in rows if r["name"] != label and r["kind"] == SYMBOLIC]
    return Roles(tuple(feats), tuple(sym), label)


def check_names(roles: Roles, table: DataFrame, skip: tuple[str, ...] = ()) -> None:
    """The sidecar's names must be the table's feature columns, in order."""
    cols = [c for c in table.columns if c not in skip and c != roles.label]
    if list(roles.features) != cols:
        raise ValueError(f"sidecar names {list(roles.features)} do not match table columns {cols}")


def dtype_roles(df: DataFrame, columns: list[str]) -> list[tuple[int, str, str]]:
    """Roles from physical types: string columns are symbolic, others continuous."""
    types = dict(df.dtypes)
    return [(i, c, SYMBOLIC if types[c] == "string" else CONTINUOUS) for i, c in enumerate(columns)]
