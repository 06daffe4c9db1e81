"""Column expressions over JSON message bodies.

A body is parsed once into a ``variant``.  Its values keep the three facts the
event rules need: whether the key was present (the value is SQL NULL only when
absent), whether it was JSON ``null``, and its JSON type.  When a key is
repeated, at any depth, the last occurrence counts.  A ``variant`` holds the
value of a number, not its notation, so number text is taken from the body.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglift.functions.text import STRICT_INTEGER_PATTERN, col_of, compute_once

# Python's repr() escapes these ASCII control characters as \xNN.
_ASCII_CONTROL = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]"

# Everything up to the next number outside a string, and that number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def number_texts(data: Column | str, values: dict[str, tuple[Column, Column]]) -> Column:
    """Struct of top-level numbers of a JSON object as they are written, from
    ``values``: key -> (value, type name).

    NULL when no value needs it: plain integers print as they are written.
    """
    def differs(v: Column, t: Column) -> Column:
        return t.startswith("D") | ((t == "BIGINT") & (F.to_json(v) == "0"))  # DECIMAL, DOUBLE, or minus zero

    needed = F.exists(F.array(*[differs(v, t) for v, t in values.values()]), lambda x: F.coalesce(x, F.lit(False)))
    quoted = F.regexp_replace(col_of(data), _NEXT_NUMBER, '$1"$2"')
    return F.when(needed, F.from_json(quoted, ", ".join(f"`{k}` string" for k in values)))


def is_single_object(data: Column | str, parsed: Column) -> Column:
    """True when the text is exactly one JSON object, white space around allowed.

    The parser itself stops after the first complete value, so the text is
    also wrapped as the first element of a two-element array: text after the
    object makes the array invalid or longer.
    """
    d = col_of(data)
    wrapped = F.concat(F.lit("["), d, F.lit("\n,0]"))
    return parsed.isNotNull() & F.coalesce(F.json_array_length(wrapped) == 2, F.lit(False))


def variant_type(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ARRAY<..>, OBJECT<..>, VOID."""
    return F.schema_of_variant(v)


def is_json_integer(t: Column, text: Column) -> Column:
    """True for a number written without fraction or exponent; ``text`` is its :func:`json_text`."""
    return (t == "BIGINT") | (t.startswith("D") & text.rlike(STRICT_INTEGER_PATTERN))


def as_string(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def json_text(v: Column, t: Column, number: Column) -> Column:
    """A string value unchanged; any other value as its JSON text.

    ``t`` is the value's type name and ``number`` its field of :func:`number_texts`.
    """
    return F.when(t == "STRING", as_string(v)).when(t.startswith("D") | (t == "BIGINT"), F.coalesce(number, F.to_json(v))).otherwise(F.to_json(v))


def text_or_default(v: Column, absent: str, t: Column, number: Column) -> Column:
    """Absent key -> ``absent``; JSON null -> NULL; string unchanged; other -> JSON text."""
    return F.when(v.isNull(), F.lit(absent)).when(t == "VOID", F.lit(None)).otherwise(json_text(v, t, number))


def python_str_repr(s: Column) -> Column:
    """Python's ``repr()`` of a text value: quoted, with backslash escapes."""
    esc = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    esc = F.replace(esc, F.lit("\n"), F.lit("\\n"))
    esc = F.replace(esc, F.lit("\r"), F.lit("\\r"))
    esc = F.replace(esc, F.lit("\t"), F.lit("\\t"))
    esc = F.when(
        esc.rlike(_ASCII_CONTROL),
        F.array_join(
            F.transform(
                F.split(esc, ""),
                lambda ch: F.when(
                    ch.rlike(_ASCII_CONTROL),
                    F.concat(F.lit("\\x"), F.lower(F.lpad(F.hex(F.ascii(ch)), 2, "0"))),
                ).otherwise(ch),
            ),
            "",
        ),
    ).otherwise(esc)
    double_quoted = s.contains("'") & ~s.contains('"')
    return F.when(double_quoted, F.concat(F.lit('"'), esc, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def _python_scalar_text(v: Column) -> Column:
    t = variant_type(v)
    return (
        F.when(F.is_variant_null(v), F.lit("None"))
        .when(t == "STRING", python_str_repr(as_string(v)))
        .when(t == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .otherwise(F.to_json(v))
    )


def python_list_text(v: Column) -> Column:
    """A JSON array as Python prints a list, e.g. ``['a', 'b']``, ``[]``, ``['a', None]``."""
    items = F.variant_get(v, "$", "array<variant>")
    return F.concat(F.lit("["), F.array_join(F.transform(items, _python_scalar_text), ", "), F.lit("]"))


def python_text(v: Column, absent: str, t: Column) -> Column:
    """How Python's ``str()`` renders a JSON value: list text for arrays, strings
    unchanged, ``None`` for JSON null, ``True``/``False``; ``absent`` when the key is missing."""
    return (
        F.when(v.isNull(), F.lit(absent))
        .when(t == "VOID", F.lit("None"))
        .when(t == "STRING", as_string(v))
        .when(t.startswith("ARRAY"), python_list_text(v))
        .when(t == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .otherwise(F.to_json(v))
    )


_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_variant_last_wins(df, name: str, data: Column | str):
    """Add ``name``: the text parsed into a ``variant`` (NULL when it is not
    JSON), keeping the last value of a repeated key.

    The variant parser reads the duplicate-key setting when the expression
    is built, so it is switched on only while this column is analysed and
    restored at once; the session setting is unchanged afterwards.
    """
    spark = df.sparkSession
    previous = spark.conf.get(_DUPLICATE_KEYS_CONF, None)
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    try:
        out = compute_once(df, **{name: F.try_parse_json(col_of(data))})
        out.schema  # analyse now, while the setting holds
    finally:
        if previous is None:
            spark.conf.unset(_DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(_DUPLICATE_KEYS_CONF, previous)
    return out
