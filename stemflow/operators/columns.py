"""Projection helpers: rename, drop, stamp and conform column lists."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemflow.functions.dates import wall_clock


def rename_present(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from the frame are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df



def drop_containing(df: DataFrame, fragments: list[str]) -> DataFrame:
    """Drop every column whose name contains one of the fragments (case-sensitive)."""
    keep = [c for c in df.columns if not any(f in c for f in fragments)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select exactly ``columns`` (name, type) in order; missing ones become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{name}`").cast(dtype) if name in present else F.lit(None).cast(dtype)).alias(name)
        for name, dtype in columns])


def audit_stamp(df: DataFrame, origin: str | None = None, run_ts: datetime | date | None = None,
                state: int | None = None, run_ts_type: str = "timestamp_ntz") -> DataFrame:
    """Stamp every row with origin (``Origen``), run time (``FechaEjecucion``) and state (``Estado``).

    The run time is one literal fixed by the caller, never each task's clock.
    """
    stamps = {}
    if origin is not None:
        stamps["Origen"] = F.lit(origin)
    if run_ts is not None:
        stamps["FechaEjecucion"] = (wall_clock(run_ts) if run_ts_type == "timestamp_ntz"
                                    else F.lit(run_ts).cast(run_ts_type))
    if state is not None:
        stamps["Estado"] = F.lit(state).cast("int")
    return df.withColumns(stamps)
