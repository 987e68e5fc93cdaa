"""Secrets in texts: passwords and tokens, access keys, hexadecimal keys and others.

A trigram index narrows the search.  Each rule's regular expression implies
which three-character strings a matching text must hold; the index lists the
texts that hold each of these, and a rule is tried only on texts in the right
combination of lists.  A rule that implies no trigram is tried on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as code
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.llm.common import any_columns, checkpointed
from hydrorank.operators.common import checked_broadcast


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    group: int = 0       # the part whose length counts
    least: int = 1       # its least length; shorter matches are dropped, though they use up their text


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("hosting", r"gh[opsu]_[A-Za-z0-9]+", 0, 40),
)
MASKED = "[secret]"
# Alternatives that are spelled out while reading an expression.
MAX_SPELLINGS = 64


def _spellings(node) -> set[str] | None:
    """All strings that a part of an expression matches, lower-cased, if they are few."""
    kind, value = node
    if kind is code.LITERAL:
        return {chr(value).lower()}
    if kind is code.AT:
        return {""}
    if kind is code.IN and all(k is code.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is code.SUBPATTERN:
        return _sequence(value[3])[0]
    if kind is code.BRANCH:
        options = [_sequence(branch)[0] for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind is code.MAX_REPEAT and value[1] == 1:
        once = _sequence(value[2])[0]
        return once and once | {""} if value[0] == 0 else once
    return None


def _sequence(parts) -> tuple[set[str] | None, list[set[str]]]:
    """(all strings that the parts match, or None; the sets of which a match holds one string each)."""
    whole, runs, run = True, [], {""}
    for part in parts:
        options = _spellings(part)
        if options is None or len(run) * len(options) > MAX_SPELLINGS:
            runs.append(run)
            whole, run = False, options or {""}
        else:
            run = {a + b for a, b in product(run, options)}
    return (run if whole else None), [*runs, run]


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a text must hold to match: for each set, all trigrams of one of its members."""
    clauses = [{frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run} for run in _sequence(parser.parse(pattern))[1]]
    return [c for c in clauses if frozenset() not in c]


def _holds(query: list[set[frozenset[str]]], present: Column) -> Column:
    every = [reduce(or_, [reduce(and_, [F.array_contains(present, t) for t in sorted(option)])
                          for option in sorted(clause, key=sorted)]) for clause in query]
    return reduce(and_, every)


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(content, kinds): the contents of ``texts(content, text)`` on which rules with trigrams must be tried."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
    lowered = texts.select("content", F.explode(F.array(F.lower("text"))).alias("low"))  # lower-cased once, not per trigram
    low = F.col("low")
    postings = lowered.select("content", F.explode(F.array_compact(F.array(
        *[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))
    lists = postings.groupBy("content").agg(F.collect_set("trigram").alias("present"))
    kinds = F.array_compact(F.array(*[F.when(_holds(q, F.col("present")), F.lit(k)) for k, q in queries.items()]))
    return lists.select("content", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """(start, kind number, end) of a rule's matches that are long enough, in code points."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    sized = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    matches = F.arrays_zip(F.transform(found, F.length).alias("size"), F.transform(sized, F.length).alias("counted"),
                           F.transform(F.split(text, rule.pattern, -1), F.length).alias("before"))
    empty = F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

    def add(state, match):
        start = state["at"] + match["before"]
        end = start + F.coalesce(match["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"))
        spans = F.when(match["counted"] >= rule.least, F.concat(F.coalesce(state["spans"], F.array()
                       .cast("array<struct<start:int,kind:int,end:int>>")), F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.coalesce(F.aggregate(matches, empty, add)["spans"], F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with a column ``secret_spans``: (start, kind number, end) in order, kinds numbered as in ``rules``.

    Null and empty texts have none.  Matches of one rule do not overlap; those
    of different rules may.
    """
    keyed = docs.withColumn("_content", F.xxhash64("text"))
    narrowed = candidates(keyed.where("text is not null").select(F.col("_content").alias("content"), "text"), rules)
    tried = keyed.join(checked_broadcast(checkpointed(narrowed)), F.col("_content") == F.col("content"), "left")
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = []
    for number, rule in enumerate(rules):
        found = _spans(F.col("text"), rule, number)
        # Every text is scanned for rules without trigrams; a quick search spares those without a match.
        needed = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.col("text").rlike(_long(rule))
        spans.append(F.when(needed, found).otherwise(none))
    return tried.select(*[F.col(f"`{c}`") for c in docs.columns], F.array_sort(F.concat(*spans)).alias("secret_spans"))


def _long(rule: Rule) -> str:
    """An expression for texts that may hold a long enough match; sharper for a class repeated, such as ``[0-9a-f]+``."""
    return rule.pattern.removesuffix("+") + f"{{{rule.least}}}" if rule.pattern.endswith("]+") else rule.pattern


def describe(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


@any_columns("text")
def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``; overlapping ones by one mark."""
    text, length = F.col("text"), F.length("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def cut(state, span):
        fresh = span["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["kept"], before, F.lit(MASKED))).otherwise(state["kept"]).alias("kept"))

    masked = F.aggregate("secret_spans", start, cut, lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, length)))
    return find_secrets(docs, rules).select(*[
        F.when(F.size("secret_spans") > 0, masked).otherwise(text).alias("text") if c == "text" else F.col(f"`{c}`")
        for c in docs.columns])
