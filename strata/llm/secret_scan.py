"""Find credentials in texts with regular expressions and a trigram index.

The strings that a rule's expression cannot do without give a Boolean query of
three-letter sequences. An inverted index lists the documents of each sequence;
only those whose lists meet a rule's query are searched with its expression.
Rules without such strings search every text.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNMENT = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, least=6,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", least=20)
HEX_RUN = SecretRule("hex", r"[0-9a-f]{24,}")
RULES = (
    ASSIGNMENT,
    ACCESS_KEY,
    HEX_RUN,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: Strings kept for one part of an expression; a part with more gives no condition.
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """Lower-case trigrams that every match has: one set of each inner list, for all inner lists."""
    clauses: list[list[set[str]]] = []

    def close(strings: set[str]) -> None:
        if strings and min(map(len, strings)) >= 3:
            clauses.append([{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(strings)])

    def strings_of(op: object, value: object) -> set[str] | None:
        """All strings that a part can match, or None if they are not few."""
        if op is kinds.LITERAL:
            return {chr(value).lower()}
        if op is kinds.BRANCH:
            parts = [sequence(part) for part in value[1]]
            return None if None in parts else set().union(*parts)
        if op is kinds.SUBPATTERN:
            return sequence(value[-1])
        if op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and value[1] == 1:
            inner = sequence(value[2])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        return None

    def sequence(parts: object) -> set[str] | None:
        out = {""}
        for op, value in parts:
            found = strings_of(op, value)
            if found is None or len(found) * len(out) > MOST_STRINGS:
                return None
            out = {a + b for a, b in product(out, found)}
        return out

    run = {""}
    for op, value in parser.parse(pattern):
        found = strings_of(op, value)
        if found is None or len(found) * len(run) > MOST_STRINGS:
            close(run)
            run = found or {""}
        else:
            run = {a + b for a, b in product(run, found)}
    close(run)
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, id)`` of the given lower-case trigrams."""
    lowered = docs.select("id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``(id, kinds)``: the rules whose trigram query each document's postings meet."""
    rows = [
        (rule.kind, c, a, t, len(trigrams), len(query))
        for rule in rules if (query := trigram_query(rule.pattern))
        for c, clause in enumerate(query) for a, trigrams in enumerate(clause) for t in sorted(trigrams)
    ]
    wanted = index.sparkSession.createDataFrame(
        rows, "kind string, clause int, choice int, trigram string, n_trigrams int, n_clauses int"
    )
    return (
        index.join(F.broadcast(wanted), "trigram")
        .groupBy("id", "kind", "clause", "choice").agg(F.count_distinct("trigram").alias("n"), F.first("n_trigrams").alias("of"), F.first("n_clauses").alias("n_clauses"))
        .where("n = of")
        .groupBy("id", "kind").agg(F.count_distinct("clause").alias("n"), F.first("n_clauses").alias("of"))
        .where("n = of")
        .groupBy("id").agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(rule: SecretRule, rank: int) -> Column:
    """Spans of a rule's matches in ``text`` as ``struct<start, rank, end, kind>``, in code points.

    The pieces between the matches give their places.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    # the last piece follows the last match
    found = F.filter(found, lambda x: x["match"].isNotNull())
    none = F.lit(None).cast("struct<start:int,rank:int,end:int,kind:string>")
    empty = F.filter(F.array(none), lambda x: x.isNotNull())

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(x["value"]) >= rule.least, F.array(span)).otherwise(empty)
        return F.struct(end.alias("at"), F.concat(state["out"], kept).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    return F.when(F.col("text").rlike(rule.pattern), F.aggregate(found, begin, step, lambda s: s["out"])).otherwise(empty)


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[SecretRule, ...] = RULES,
    to: str = "secrets",
) -> DataFrame:
    """Add the column ``to``: spans of secrets as ``struct<start, rank, end, kind>``, in order.

    Places count code points from 0, ends are exclusive, and the rank is the
    rule's place in ``rules``. NULL texts have no secrets. A row whose key is
    NULL is not in the index and is searched for every rule.
    """
    names = docs.columns
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.struct(*names).alias("row"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for q in queries.values() for clause in q for choice in clause for t in choice})
    found = candidates(trigram_index(rows.where("id is not null"), trigrams), rules) if trigrams else None
    rows = rows.join(found, "id", "left") if found is not None else rows.withColumn("kinds", F.array())
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    spans = [
        F.when(F.col("id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)), _spans(rule, k)).otherwise(empty)
        if queries[rule.kind] else _spans(rule, k)
        for k, rule in enumerate(rules)
    ]
    return rows.select(
        *[F.col("row")[c].alias(c) for c in names if c != to], F.array_sort(F.concat(*spans)).alias(to)
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each basic kind in every document, and where all of them are."""
    docs = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    basic = F.filter("secrets", lambda s: s["rank"] < 3)
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(_listed(basic).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by a mask and update ``n_chars`` where it exists."""
    names = docs.columns
    spans = "secrets" if "secrets" not in names else "secrets of " + "".join(names)
    found = find_secrets(docs, to=spans)

    def step(state: Column, s: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        fresh = F.when(s["start"] >= state["at"], F.lit(mask)).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], between, fresh).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(
        F.col(spans), begin, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    )
    found = found.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text"))).drop(spans)
    if "n_chars" in names:
        found = found.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return found.select(names)
