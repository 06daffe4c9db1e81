"""Quality rules kept as a ledger: every rule is evaluated once per document, and
its verdict stored as one bit beside the measurements it came from.

Policies are sets of rules with a version name.  Applying one, comparing versions
and finding what each rule removes on its own are then bitwise operations on the
ledger; the texts are not read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.llm.words import SpanHasher, find_words, per_text, repeated, shingles, text_slices

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

#: Each rule names a fault; its bit is its position in this list.  Add rules at the end only,
#: so that stored ledgers keep their meaning.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("duplicate_lines", "2 * n_dup_lines > n_lines"),
]

#: Rules of each policy version.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_phrases"],
    "2": ["few_words", "repeated_phrases", "odd_word_length", "many_symbols", "duplicate_lines"],
}


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher(fold_case=False)
    for batch in batches:
        for part in text_slices(batch.column("text")):
            words = find_words(part)
            n_words = np.diff(words.offsets)
            in_word = np.zeros(len(part.data) + 1, dtype=np.int8)
            in_word[words.starts] = 1
            in_word[words.ends] -= 1
            starts_char = (part.data & 0xC0) != 0x80
            chars = starts_char & (np.cumsum(in_word, dtype=np.int8)[:-1] > 0)

            windows, first = shingles(hasher(part.data, words.starts, words.ends), words.offsets, 3)
            owner = np.repeat(np.arange(len(part)), np.diff(first))
            twice, _ = repeated(windows, owner)
            twice &= n_words[owner] >= 3
            at = (np.arange(len(windows)) + (words.offsets[:-1] - first[:-1])[owner])[twice]
            covered = np.zeros(len(words.starts) + 3, dtype=bool)
            for j in range(3):
                covered[at + j] = True

            newline = np.flatnonzero(part.data == 0x0A)
            line_starts = np.sort(np.concatenate([part.offsets[:-1], newline + 1]), kind="stable")
            line_ends = np.sort(np.concatenate([newline, part.offsets[1:]]), kind="stable")
            has_word = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
            line_starts, line_ends = line_starts[has_word], line_ends[has_word]
            line_owner = np.searchsorted(part.offsets, line_starts, side="right") - 1
            _, again = repeated(hasher(part.data, line_starts, line_ends), line_owner)

            counts = [n_words, per_text(chars, part.offsets), per_text(_SYMBOL[part.data], part.offsets),
                      np.bincount(line_owner, minlength=len(part)),
                      np.bincount(line_owner[again], minlength=len(part)),
                      per_text(covered[:-3], words.offsets)]
            rest = batch.drop_columns(["text"]).slice(part.first, len(part))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, *(pa.array(c.astype(np.int64)) for c in counts)], [*rest.schema.names, *MEASURES])


def measure(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id and the measurements of each document's whole text.

    Words are runs of characters other than space and tab to carriage return;
    ``n_repeat_words`` counts the words inside three-word windows that the text
    holds twice or more; ``n_dup_lines`` the lines with a word that equal an
    earlier one.  A null text has none of anything.  Rows stay as they are:
    repeated ids give repeated rows.
    """
    slim = documents.select(id_column, "text")
    kind = slim.schema[id_column].dataType.simpleString()
    return slim.mapInArrow(_measure_batches, f"`{id_column}` {kind}, " + ", ".join(f"{m} long" for m in MEASURES))


def rule_bits(rules: list[tuple[str, str]] = RULES) -> Column:
    """One long with the bit of every failed rule set."""
    bits = F.lit(0).cast("long")
    for i, (_, failed) in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return bits


def ledger(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Measurements of each document with ``failed_rules``, the bits of the rules it fails."""
    return measure(documents, id_column).withColumn("failed_rules", rule_bits())


def policy_mask(policy: str) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def fails(policy: str, failed_rules: Column | str = "failed_rules") -> Column:
    """Whether a ledger row fails any rule of the policy."""
    bits = F.col(failed_rules) if isinstance(failed_rules, str) else failed_rules
    return bits.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of the policy: documents that fail it, and those that only this rule removes.

    Dropping the rule from the policy would bring back exactly the latter.
    An empty ledger gives zeros.
    """
    names = [name for name, _ in RULES]
    within = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long"))
    bits = {rule: F.lit(1 << names.index(rule)).cast("long") for rule in POLICIES[policy]}
    counts = entries.agg(*(F.struct(
        F.lit(rule).alias("rule"),
        F.count_if(within.bitwiseAND(bit) != 0).alias("failed"),
        F.count_if(within == bit).alias("only_this_rule")).alias(rule) for rule, bit in bits.items()))
    return counts.select(F.inline(F.array(*bits)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of all documents with the verdicts of the base and the current policy."""
    return ledger(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("2")).alias("kept"), "n_lines", "failed_rules")
