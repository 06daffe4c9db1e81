"""Routing of tagged network-log lines to their record tables.

A tagged line is comma-separated text whose field 0 names the record kind.
``classify`` decides, per line and in one projection, which table the line
belongs to, whether it is silently dropped (blank or unknown tag), or whether
it is rejected (known tag, malformed).  Everything downstream -- the four
table writes, the quarantine, per-file accounting and the traffic reports --
is a filter and projection over that one classification, so a single scan
feeds every branch and no branch needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglift.functions.text import compute_once, field, split_fields, strict_long, strip_trailing_cr
from loglift.layouts import TAGGED_LAYOUTS, TaggedLayout, wide_tagged_columns

DROPPED = "dropped"
REJECTED = "rejected"
TOO_FEW_FIELDS = "too_few_fields"
BAD_INTEGER = "bad_integer"


def classify(lines: DataFrame, layouts=TAGGED_LAYOUTS, value_col: str = "value") -> DataFrame:
    """Add ``fields``, ``tag``, ``outcome`` and ``reason`` to a DataFrame of lines.

    ``outcome`` is the target table name, ``dropped`` or ``rejected``;
    ``reason`` is set only for rejected lines.
    """
    outcome, reason = outcome_columns(layouts)
    return _with_fields(lines, value_col).withColumn("outcome", outcome).withColumn("reason", reason)


def _with_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    fields = split_fields(strip_trailing_cr(value_col))
    return compute_once(lines, fields=fields).withColumn("tag", F.get(F.col("fields"), 0))


def outcome_columns(layouts=TAGGED_LAYOUTS) -> tuple[Column, Column]:
    """``outcome`` and ``reason`` of a line from its ``fields`` and ``tag``."""
    f = F.col("fields")
    n = F.size(f)

    outcome: Column | None = None
    reason: Column | None = None
    for lay in layouts:
        is_tag = F.col("tag") == F.lit(lay.tag)
        long_enough = n >= lay.fields_needed
        ints_ok = F.lit(True)
        for c in lay.integer_columns:
            ints_ok = ints_ok & strict_long(field(f, 1 + lay.columns.index(c))).isNotNull()
        this_outcome = F.when(long_enough & ints_ok, F.lit(lay.table)).otherwise(F.lit(REJECTED))
        this_reason = (
            F.when(~long_enough, F.lit(TOO_FEW_FIELDS))
            .when(~ints_ok, F.lit(BAD_INTEGER))
        )
        outcome = F.when(is_tag, this_outcome) if outcome is None else outcome.when(is_tag, this_outcome)
        reason = F.when(is_tag, this_reason) if reason is None else reason.when(is_tag, this_reason)
    return outcome.otherwise(F.lit(DROPPED)), reason


def project_layout(classified: DataFrame, layout: TaggedLayout, lineage=("file_name", "line_no")) -> DataFrame:
    """Rows routed to ``layout.table`` with that layout's columns (plus lineage)."""
    f = F.col("fields")
    cols = [F.col(c) for c in lineage]
    for i, name in enumerate(layout.columns, start=1):
        v = field(f, i)
        if name in layout.integer_columns:
            v = strict_long(v)
        cols.append(v.alias(name))
    return classified.where(F.col("outcome") == F.lit(layout.table)).select(*cols)


def routed_records(lines: DataFrame, layouts=TAGGED_LAYOUTS) -> DataFrame:
    """Every written line with ``target``, lineage and the union of all layout columns.

    Columns that do not belong to a row's table are NULL.
    """
    c = classify(lines, layouts)
    return wide_projection(c, layouts)


def wide_projection(classified: DataFrame, layouts=TAGGED_LAYOUTS, with_rejected: bool = False) -> DataFrame:
    """Routed rows with the columns of all layouts; with ``with_rejected`` also the rejected
    lines, their text in ``value`` and their ``reason``, so both come from one parse."""
    written, cols = _wide_columns(layouts, with_rejected)
    return classified.where(written).select(*cols)


def tagged_router(layouts=TAGGED_LAYOUTS) -> Callable[[DataFrame], DataFrame]:
    """A function that classifies lines and gives their wide rows, rejected lines included.

    Its some two hundred expressions are built once, so a stream can apply it to every small batch.
    """
    outcome, reason = outcome_columns(layouts)
    written, cols = _wide_columns(layouts, with_rejected=True)
    return lambda lines: _with_fields(lines).withColumn("outcome", outcome).withColumn("reason", reason).where(written).select(*cols)


def _wide_columns(layouts, with_rejected: bool) -> tuple[Column, list[Column]]:
    """Which classified lines :func:`wide_projection` keeps, and its columns."""
    f = F.col("fields")
    tables = [lay.table for lay in layouts]
    cols = [F.col("outcome").alias("target"), F.col("file_name"), F.col("line_no")]
    for name in wide_tagged_columns(layouts):
        # Group the tables holding this column by its position, so a column
        # at one position in every table is a single test, not one per table.
        by_pos: dict[tuple[int, bool], list[str]] = {}
        for lay in layouts:
            if name in lay.columns:
                by_pos.setdefault((1 + lay.columns.index(name), name in lay.integer_columns), []).append(lay.table)
        expr: Column | None = None
        for (pos, integer), owners in by_pos.items():
            v = strict_long(field(f, pos)) if integer else field(f, pos)
            cond = F.col("outcome").isin(owners)
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        cols.append(expr.alias(name))
    if with_rejected:
        tables.append(REJECTED)
        cols += [F.when(F.col("outcome") == REJECTED, F.col("value")).alias("value"), F.col("reason")]
    return F.col("outcome").isin(tables), cols


def rejected_lines(lines: DataFrame, layouts=TAGGED_LAYOUTS) -> DataFrame:
    """Lines of a known tag that cannot be written, with the reason."""
    return (
        classify(lines, layouts)
        .where(F.col("outcome") == F.lit(REJECTED))
        .select("file_name", "line_no", "value", "reason")
    )


def branch(lines: DataFrame, layout: TaggedLayout) -> DataFrame:
    """Rows that the routing writes to one table, with lineage."""
    return project_layout(classify(lines, (layout,)), layout)


def data_rows(lines: DataFrame, layouts=TAGGED_LAYOUTS[:3]) -> DataFrame:
    """Rows written to the bandwidth, rule and local tables, with ``target``,
    ``applianceName``, ``site`` (siteName, or localSiteName for local rows)
    and ``generateTime``."""
    c = classify(lines, layouts)
    f = F.col("fields")
    site = None
    for lay in layouts:
        name = "siteName" if "siteName" in lay.columns else "localSiteName"
        cond = F.col("outcome") == F.lit(lay.table)
        v = field(f, 1 + lay.columns.index(name))
        site = F.when(cond, v) if site is None else site.when(cond, v)
    return c.where(F.col("outcome").isin([lay.table for lay in layouts])).select(
        F.col("file_name"), F.col("line_no"), F.col("outcome").alias("target"),
        field(f, 2).alias("applianceName"), site.alias("site"),
        field(f, 4).alias("generateTime"),
    )

