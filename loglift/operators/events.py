"""Flattening of JSON log-event messages into the seventeen-column event table.

The same transform serves the batch backfill, the streaming ingestion and
the quarantine: ``flatten`` adds a ``reason`` column that is NULL for an
accepted message, so accepted and rejected rows always partition the input.
Everything is a projection of built-in expressions; a message is parsed once
and no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglift.functions.jsonvalues import (
    as_string,
    is_json_integer,
    is_single_object,
    json_text,
    number_texts,
    python_text,
    text_or_default,
    variant_type,
    with_variant_last_wins,
)
from loglift.functions.text import DIGITS_ONLY_PATTERN, compute_once, epoch_seconds_to_ntz
from loglift.layouts import EVENT_COLUMNS, EVENT_KEYS, EVENT_TEXT_KEYS

NOT_JSON_OBJECT = "not_json_object"
MISSING_RAW = "missing_raw"
BAD_INDEXTIME = "bad_indextime"


def _parsed(messages: DataFrame, data_col: str, keys) -> tuple[DataFrame, dict, dict, dict, Column]:
    """The messages with their parsed bodies; per key its value, type name and
    number text; and the reason to reject a message."""
    df = with_variant_last_wins(messages, "_body", data_col)
    df = compute_once(df, **{f"_v{i}": F.variant_get("_body", f"$.{k}", "variant") for i, k in enumerate(keys)})
    v = {k: F.col(f"_v{i}") for i, k in enumerate(keys)}
    df = compute_once(df, **{f"_t{i}": variant_type(v[k]) for i, k in enumerate(keys)})
    t = {k: F.col(f"_t{i}") for i, k in enumerate(keys)}
    df = compute_once(df, _numbers=number_texts(data_col, {k: (v[k], t[k]) for k in keys}))
    n = {k: F.col("_numbers").getField(k) for k in keys}

    is_object = is_single_object(data_col, F.col("_body")) & F.col(data_col).rlike(r"\A[ \t\r\n]*\{")
    ix, ix_type = v["_indextime"], t["_indextime"]
    ix_text = json_text(ix, ix_type, n["_indextime"])
    ix_ok = is_json_integer(ix_type, ix_text) | ((ix_type == "STRING") & ix_text.rlike(DIGITS_ONLY_PATTERN))
    reason = (
        F.when(~is_object, F.lit(NOT_JSON_OBJECT))
        .when(v["_raw"].isNull() | (t["_raw"] != "STRING"), F.lit(MISSING_RAW))
        .when(ix.isNotNull() & ~ix_ok, F.lit(BAD_INDEXTIME))
    )
    return df, v, t, n, reason


def flatten(messages: DataFrame, data_col: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Event columns plus ``reason`` (NULL when the message is accepted).

    Rules: the body must be exactly one JSON object; ``_raw`` must be a
    string; ``_indextime`` is ``0`` when absent and otherwise a JSON integer
    or a string of digits.  Other read keys default to the text ``null`` when
    absent and stay SQL NULL for JSON null; numbers keep their notation.
    Line feeds are removed from ``_raw``; ``_si`` is rendered as Python list text.
    """
    df, v, t, n, reason = _parsed(messages, data_col, EVENT_KEYS)
    ix_text = text_or_default(v["_indextime"], "0", t["_indextime"], n["_indextime"])
    out = {
        "datetime_indextime": epoch_seconds_to_ntz(ix_text.try_cast("long")),
        "_indextime": ix_text,
        "_raw": F.replace(as_string(v["_raw"]), F.lit("\n"), F.lit("")),
        "_si": python_text(v["_si"], "null", t["_si"]),
    }
    for k in EVENT_TEXT_KEYS:
        out[k] = text_or_default(v[k], "null", t[k], n[k])
    cols = [F.col(c) for c in keep]
    cols += [F.col("message_id")] + [out[c].alias(c) for c in EVENT_COLUMNS[1:]]
    return df.select(*cols, reason.alias("reason"))


def accepted_events(messages: DataFrame, data_col: str = "data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted messages as event-table rows (redelivered copies kept)."""
    f = flatten(messages, data_col, keep)
    return f.where(F.col("reason").isNull()).drop("reason")


def rejected_messages(messages: DataFrame, data_col: str = "data") -> DataFrame:
    """Rejected messages with the first failing reason."""
    df, *_, reason = _parsed(messages, data_col, ("_raw", "_indextime"))
    out = df.select("message_id", "publish_time", F.col(data_col).alias("data"), reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def one_per_message(events: DataFrame) -> DataFrame:
    """Keep one row per ``message_id``; redelivered copies are identical.

    ``dropDuplicates`` aggregates partially before its shuffle, so a message
    redelivered many times is reduced in every task first.
    """
    return events.dropDuplicates(["message_id"])
