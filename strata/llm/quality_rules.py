"""Heuristic quality rules, applied as a short-circuit cascade.

Each rule's cost and share of rejected texts are measured on a sample. Rules
that reject most for their cost come first, and a text that one rule rejects is
not looked at by the later ones.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
#: Words of ``text``: runs of characters other than space and 0x09 to 0x0D.
WORDS = r"array_remove(split(text, '[ \\t\\n\\x0B\\f\\r]+'), '')"

#: Lines with a word that equal an earlier line.
DUPLICATE_LINES = r"""transform(array(filter(split(text, '\\n'), l -> l RLIKE '[^ \\t\\n\\x0B\\f\\r]')),
    lines -> size(lines) - size(array_distinct(lines)))[0]"""

#: Whether no window of five words occurs twice. Words hold no space, so the windows that begin at
#: every fifth word can be cut out of the joined text, once for each of five first words.
_WINDOW_TEXT = " ".join(["[^ ]++"] * WINDOW)
_ALL_DIFFER = f"""size(array_distinct(concat({', '.join(
    f"regexp_extract_all(array_join(slice(words, {k + 1}, size(words)), ' '), '{_WINDOW_TEXT}', 0)"
    for k in range(WINDOW))}))) = size(words) - {WINDOW - 1}"""

#: Words inside five-word windows that occur twice or more. Only texts with a repeated window sort
#: the windows' hashes to find them, and then count the words that they cover.
REPEATED_WORDS = f"""CASE WHEN size(words) <= {WINDOW} THEN 0 WHEN {_ALL_DIFFER} THEN 0 ELSE
    transform(array(sort_array(transform(
        sequence(0, size(words) - {WINDOW}), i -> struct(xxhash64(slice(words, i + 1, {WINDOW})) AS h, i)))), sorted ->
        transform(array(sort_array(transform(filter(sorted, (x, k) ->
            (k > 0 AND sorted[greatest(k - 1, 0)].h = x.h)
            OR (k < size(sorted) - 1 AND sorted[least(k + 1, size(sorted) - 1)].h = x.h)), x -> x.i))), places ->
            aggregate(places, struct(0 AS n, -{WINDOW} AS last),
                (s, p) -> struct(s.n + least({WINDOW}, p - s.last) AS n, p AS last), s -> s.n))[0])[0] END"""

MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "length(text) - length(regexp_replace(text, '[#*$%&|<>]+', ''))",
    "n_dup_lines": DUPLICATE_LINES,
    "n_repeat_words": REPEATED_WORDS,
    "n_lines": r"size(split(text, '\\n'))",
    "n_capitals": "length(regexp_replace(text, '[^A-Z]+', ''))",
}


@dataclass(frozen=True)
class QualityRule:
    """Rejects texts that meet ``condition``, SQL over the measures in braces, ``text`` and ``words``."""

    name: str
    condition: str

    def rejects(self, known: tuple[str, ...] = ()) -> Column:
        """The condition; measures in ``known`` are read from columns of that name."""
        values = {k: k if k in known else f"({v})" for k, v in MEASURES.items()}
        return F.coalesce(F.expr(self.condition.format(**values)), F.lit(False))


TOO_SHORT = QualityRule("too_short", "{n_words} < 10")
REPETITIVE = QualityRule("repetitive", "100L * {n_repeat_words} > 20L * {n_words}")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("symbols", "5L * {n_symbols} > {n_words}"),
    QualityRule("word_length", "{word_chars} < 2L * {n_words} OR {word_chars} > 20L * {n_words}"),
    QualityRule("repeated_lines", "{n_lines} >= 10 AND 2L * {n_dup_lines} > {n_lines}"),
    QualityRule("capitals", "3L * {n_capitals} > {word_chars}"),
)


def with_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the array ``words``; ``text`` becomes the empty text where it was NULL."""
    return docs.withColumn("text", F.coalesce(F.col(text), F.lit(""))).withColumn("words", F.expr(WORDS))


def ordered_by_gain(
    docs: DataFrame, rules: tuple[QualityRule, ...] = RULES, known: tuple[str, ...] = (), sample_rows: int = 2000
) -> list[QualityRule]:
    """Rules by texts rejected per second, best first, measured on up to ``sample_rows`` rows.

    The order changes the work, never the verdict: a text is kept if no rule rejects it.
    """
    sample = with_words(docs).limit(sample_rows).cache()
    try:
        if sample.isEmpty():
            return list(rules)
        gains = {}
        for rule in rules:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects(known))).first()[0]
            gains[rule] = (rejected + 0.5) / (time.perf_counter() - began)
        return sorted(rules, key=lambda r: -gains[r])
    finally:
        sample.unpersist()


def first_rejection(rules: list[QualityRule], known: tuple[str, ...] = ()) -> Column:
    """Name of the first rule that rejects the row, else NULL. Later rules are not evaluated."""
    found = F.when(rules[0].rejects(known), F.lit(rules[0].name))
    for rule in rules[1:]:
        found = found.when(rule.rejects(known), F.lit(rule.name))
    return found


def apply_rules(docs: DataFrame, rules: tuple[QualityRule, ...] = RULES) -> DataFrame:
    """Add ``rejected_by``: the rule that rejects the text, or NULL where all accept it.

    NULL and empty texts count as texts without words. Columns named ``words``
    and ``rejected_by`` are replaced.
    """
    order = ordered_by_gain(docs.select("text"), rules)
    held = with_words(docs.select("text", F.struct(*docs.columns).alias("row")))
    held = held.select("row", first_rejection(order).alias("rejected_by"))
    return held.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "rejected_by"], "rejected_by")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Basic text measures of every document and whether the quality rules keep it.

    The measures are reported for all documents, so the cascade reads them
    from their columns and computes only what the remaining rules need.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measured = with_words(docs).select("doc_id", "text", "words", *[F.expr(MEASURES[m]).cast("long").alias(m) for m in shown])
    base = TOO_SHORT.rejects(shown) | REPETITIVE.rejects(shown)
    order = ordered_by_gain(docs, tuple(r for r in RULES if r not in (TOO_SHORT, REPETITIVE)))
    return measured.select(
        "doc_id", *shown, base.alias("base_failed"),
        F.when(base, F.lit(False)).otherwise(first_rejection(order, shown).isNull()).alias("kept"),
    )
