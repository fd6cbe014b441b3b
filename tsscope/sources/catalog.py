"""Variable catalogue: short labels (VAR1..) mapped to observation columns.

The catalogue is metadata - one row per variable - so it is read once while
the plan is built.  Everything that touches readings stays in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsscope.functions.predicates import usable
from tsscope.sources.tables import quoted

DEFAULT_THRESHOLD = 900.0  # default level for "count at or above"
DEFAULT_TARGET = 900.0  # default value for "count equal"


@dataclass(frozen=True)
class Variable:
    label: str
    column_name: str
    threshold: float
    target: float
    enabled: bool


def load_variables(catalog: DataFrame, observations: DataFrame) -> list[Variable]:
    """Variables whose column exists in ``observations``, in label order; null threshold and target become 900."""
    return _collect(catalog.where(F.col("column_name").isin(observations.columns)))


def _collect(catalog: DataFrame) -> list[Variable]:
    rows = catalog.select("label", "column_name", "threshold", "target", "enabled").orderBy("label").collect()
    return [
        Variable(
            r["label"],
            r["column_name"],
            DEFAULT_THRESHOLD if r["threshold"] is None else float(r["threshold"]),
            DEFAULT_TARGET if r["target"] is None else float(r["target"]),
            bool(r["enabled"]),
        )
        for r in rows
    ]


def active_variables(catalog: DataFrame, observations: DataFrame) -> list[Variable]:
    """Enabled variables whose column exists in ``observations``."""
    return [v for v in load_variables(catalog, observations) if v.enabled]


def resolve_label(catalog: DataFrame, label: str) -> Variable:
    """Catalogue entry of an exactly matching label."""
    for v in _collect(catalog.where(F.col("label") == label)):
        return v
    raise KeyError(f"label {label!r} is not in the variable catalogue")


def variable_presence(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Per catalogue row: does its column exist, and how many usable values it holds.

    All present columns are counted in one aggregation over ``observations``.
    Returns ``(label, column_name, present, enabled, usable_rows)``.
    """
    present = sorted({v.column_name for v in load_variables(catalog, observations)})
    if present:
        counts = observations.agg(
            *[F.count_if(usable(F.col(quoted(c)))).alias(f"_n{i}") for i, c in enumerate(present)]
        )
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("usable_rows"))
              for i, c in enumerate(present)]
        )
        per_column = counts.select(F.explode(pairs).alias("p")).select("p.*")
    else:
        per_column = catalog.sparkSession.createDataFrame([], "column_name string, usable_rows bigint")
    # one row per column name, at most the catalogue's size: a checked broadcast
    return catalog.join(F.broadcast(per_column), "column_name", "left").select(
        "label",
        "column_name",
        F.col("usable_rows").isNotNull().alias("present"),
        "enabled",
        F.col("usable_rows").cast("bigint").alias("usable_rows"),
    )


def to_long(
    observations: DataFrame,
    variables: list[Variable],
    ids: tuple[str, ...] = ("obs_id", "source_id", "ts"),
    time_col: str = "ts",
) -> DataFrame:
    """Every variable as ``(ids..., label, value)`` rows in one scan.

    Keeps rows with a non-null time and a usable (not null, not NaN) value;
    infinities stay.  The unpivot is a projection (Expand), with no shuffle.
    """
    if not variables:
        raise ValueError("no variables to unpivot")
    wide = observations.where(F.col(quoted(time_col)).isNotNull()).select(
        *[F.col(quoted(c)) for c in ids],
        *[F.col(quoted(v.column_name)).cast("double").alias(v.label) for v in variables],
    )
    long = wide.unpivot([quoted(c) for c in ids], [quoted(v.label) for v in variables], "label", "value")
    return long.where(usable(F.col("value")))
