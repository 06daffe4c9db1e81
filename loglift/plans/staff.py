"""Staff CSV exports: type inference, column quality and department headcount.

The exports arrive as text lines (one row per line, line 1 of each file is
the header).  Values are read with Spark's CSV parser; the column types are
inferred by one aggregate over all records, then applied in a second
projection, so inference never collects data to the driver -- only one
small row of per-column flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.functions.text import STRICT_INTEGER_PATTERN, compute_once, strip_trailing_cr
from loglift.layouts import STAFF_HEADER, STAFF_NULL_TOKENS
from loglift.operators.documents import csv_field_count
from loglift.sources.files import read_table

STAFF = "staff_csv_lines"

_DOUBLE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Intended type of each staff column, for the quality report.
STAFF_INTENDED_TYPES = {
    "emp_id": "integer", "full_name": "text", "dept_id": "integer", "dept_name": "text",
    "salary": "decimal", "hire_date": "date", "manager_id": "integer", "is_active": "boolean",
    "office": "text", "notes": "text",
}


def csv_records(lines: DataFrame, header=STAFF_HEADER, null_tokens=STAFF_NULL_TOKENS) -> DataFrame:
    """Record lines (not line 1, not blank) parsed as quoted CSV into the text columns of ``header``.

    Line 1 of each file names its columns, so files may order them differently, have more
    of them, or lack some, which are then NULL.  A file without line 1 has the order of
    ``header``.  Values listed in ``null_tokens`` become NULL; nothing is trimmed.
    """
    line = strip_trailing_cr("value")
    titles = lines.where("line_no = 1").select(F.col("file_name").alias("_file"), F.regexp_replace(line, r"\A\x{FEFF}", "").alias("_titles"))
    width = max(len(header), titles.agg(F.max(csv_field_count(F.col("_titles")))).first()[0] or 0)
    schema = ", ".join(f"c{i} STRING" for i in range(width))

    def fields(text: str) -> Column:
        return F.from_csv(text, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})

    titles = compute_once(titles.dropDuplicates(["_file"]), _t=fields("_titles"))
    names = F.array(*[F.trim(F.col(f"_t.c{i}")) for i in range(width)])
    titles = titles.select("_file", *[F.array_position(names, c).cast("int").alias(f"_at_{c}") for c in header])

    body = lines.where((F.col("line_no") > 1)).select("file_name", "line_no", line.alias("_line"))
    body = body.where(F.trim(F.col("_line")) != "").join(titles, F.col("file_name") == F.col("_file"), "left")
    parsed = compute_once(body, _r=fields("_line"))
    parsed = compute_once(parsed, _v=F.array(*[F.col(f"_r.c{i}") for i in range(width)]))

    def value(i: int, name: str) -> Column:
        return F.get("_v", F.coalesce(F.col(f"`_at_{name}`"), F.lit(i + 1)) - 1)

    return parsed.select("file_name", "line_no", *[F.when(~value(i, c).isin(*null_tokens), value(i, c)).alias(c) for i, c in enumerate(header)])


def _fits(c: Column, kind: str) -> Column:
    if kind == "bigint":
        return c.rlike(STRICT_INTEGER_PATTERN) & c.try_cast("long").isNotNull()
    if kind == "double":
        return c.rlike(_DOUBLE_PATTERN)
    if kind == "boolean":
        return c.rlike(_BOOLEAN_PATTERN)
    return F.lit(True)


def infer_types(records: DataFrame, columns=STAFF_HEADER) -> dict[str, str]:
    """Narrowest of bigint, double, boolean, string that every non-null value fits."""
    checks = []
    for c in columns:
        for kind in ("bigint", "double", "boolean"):
            checks.append(F.bool_and(F.coalesce(_fits(F.col(c), kind), F.lit(True))).alias(f"{c}|{kind}"))
    flags = records.agg(*checks).first().asDict()
    out = {}
    for c in columns:
        out[c] = next((k for k in ("bigint", "double", "boolean") if flags[f"{c}|{k}"]), "string")
    return out


def apply_types(records: DataFrame, types: dict[str, str]) -> DataFrame:
    cols = []
    for c, t in types.items():
        v = F.col(c)
        if t == "boolean":
            v = F.lower(v) == "true"
        elif t != "string":
            v = v.cast(t)
        cols.append(F.when(F.col(c).isNotNull(), v).alias(c))
    return records.select(*cols)


def typed_staff(lines: DataFrame, schema: dict[str, str] | None = None) -> DataFrame:
    """Staff records typed by ``schema``, or by inference when none is given."""
    records = csv_records(lines)
    return apply_types(records, schema or infer_types(records))


def staff_csv_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: records, nulls, values invalid for the intended type, distinct values."""
    records = csv_records(read_table(spark, data_dir, STAFF))
    pairs = records.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"), _valid(F.col(c), STAFF_INTENDED_TYPES[c])
                 .alias("ok"))
        for c in STAFF_HEADER])).alias("p")).select("p.*")
    return pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.col("v").isNotNull() & ~F.col("ok")).alias("invalid"),
        F.countDistinct("v").alias("distinct_values"),
    )


def _valid(c: Column, kind: str) -> Column:
    if kind == "integer":
        return F.coalesce(c.rlike(STRICT_INTEGER_PATTERN), F.lit(False))
    if kind == "decimal":
        return F.coalesce(c.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.lit(False))
    if kind == "date":
        return F.coalesce(c.rlike(_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))
    if kind == "boolean":
        return F.coalesce(c.rlike(_BOOLEAN_PATTERN), F.lit(False))
    return F.lit(True)


def dept_headcount_of(staff: DataFrame) -> DataFrame:
    s = staff.dropDuplicates()
    return s.groupBy("dept_id", "dept_name").agg(
        F.countDistinct("emp_id").alias("employees"),
        F.countDistinct(F.when(F.col("is_active"), F.col("emp_id"))).alias("active"),
        F.coalesce(F.sum("salary"), F.lit(0.0)).alias("salary_total"),
        F.avg("salary").alias("avg_salary"),
        F.count_if(F.col("salary").isNull()).alias("missing_salary"),
    )


def dept_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees, active staff and salary totals per department."""
    return dept_headcount_of(typed_staff(read_table(spark, data_dir, STAFF)))
