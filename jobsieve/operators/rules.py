"""Rule lists as data, matched with native expressions.

Screens take their word lists from a rules table
``(ruleset, priority, term, mode, normalize, reason)``, maintained by people. A
ruleset is read once and reports the lowest-priority rule that matches. A short
list becomes a ``CASE WHEN`` chain in generated code, without join or shuffle. A
long one is joined through an index of its terms (``with_match_index``); where only
an expression fits, it is searched as a constant array.

Modes: ``substring`` (the term occurs anywhere), ``word`` (the term has a
space or the string edge on both sides) and ``exact`` (the trimmed text
equals the term). With ``normalize`` a match on the employer key also counts.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import col, employer_key, strip_ws
from jobsieve.operators.term_index import indexed, term_hits

# Longest list compiled into a CASE WHEN chain, whose code grows with each rule.
LONGEST_CHAIN = 500


@dataclass(frozen=True)
class Rule:
    priority: int
    term: str
    mode: str
    normalize: bool
    reason: str


# Rule books already read, for as long as their rules DataFrame is in use.
_BOOKS: WeakKeyDictionary[DataFrame, dict[str, list[Rule]]] = WeakKeyDictionary()


def rule_book(rules: DataFrame) -> dict[str, list[Rule]]:
    """Every ruleset of a rules table, lowest priority first, copies removed.

    The table is read once, in a single stage; copies are removed here.
    """
    if rules in _BOOKS:
        return _BOOKS[rules]
    rows = rules.select("ruleset", "priority", "term", "mode", "normalize", "reason").collect()
    book: dict[str, list[Rule]] = {}
    for ruleset, priority, term, mode, normalize, reason in dict.fromkeys(map(tuple, rows)):
        book.setdefault(ruleset, []).append(
            Rule(priority if priority is not None else 1 << 30, term or "",
                 mode or "substring", bool(normalize), reason))
    for v in book.values():
        v.sort(key=lambda r: (r.priority, len(r.term), r.term))
    _BOOKS[rules] = book
    return book


def load_rules(rules: DataFrame, ruleset: str) -> list[Rule]:
    """Rules of one set, lowest priority first, copies removed."""
    return list(rule_book(rules).get(ruleset, []))


def terms(rules: list[Rule]) -> list[str]:
    return [r.term for r in rules]


def _hit(text: Column, rule: Rule, mode: str | None = None) -> Column:
    mode = mode or rule.mode
    term = F.lit(rule.term)
    if mode == "exact":
        return strip_ws(text) == term
    if mode == "word":
        padded = F.concat(F.lit(" "), text, F.lit(" "))
        return F.instr(padded, F.concat(F.lit(" "), term, F.lit(" "))) > 0
    return F.instr(text, term) > 0


def match_index(text, rules: list[Rule], key=None, mode: str | None = None) -> Column:
    """0-based index of the first rule that matches ``text``, else null.

    ``text`` should already be lower-cased; ``key`` is the employer key used
    by rules with ``normalize``; ``mode`` overrides every rule's own mode.
    """
    text = col(text)
    key_col = col(key) if key is not None else None
    if len(rules) > LONGEST_CHAIN:
        return _search(text, rules, key_col, mode)
    out = None
    for i, rule in enumerate(rules):
        cond = _hit(text, rule, mode)
        if rule.normalize and key_col is not None:
            cond = cond | _hit(key_col, rule, mode)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out if out is not None else F.lit(None).cast("int")


def _hit_by_mode(text: Column, term: Column, mode: Column) -> Column:
    """Whether a rule matches whose term and mode are themselves data."""
    padded = lambda c: F.concat(F.lit(" "), c, F.lit(" "))
    return (F.when(mode == "exact", strip_ws(text) == term)
            .when(mode == "word", F.instr(padded(text), padded(term)) > 0)
            .otherwise(F.instr(text, term) > 0))


def _search(text: Column, rules: list[Rule], key: Column | None, mode: str | None) -> Column:
    """:func:`match_index` for a long list, held as one constant."""
    rows = [asdict(rule) | {"place": i, "mode": mode or rule.mode} for i, rule in enumerate(rules)]
    table = constant(rows, "place int, term string, mode string, normalize boolean")

    def matches(r: Column) -> Column:
        found = _hit_by_mode(text, r["term"], r["mode"])
        return found if key is None else found | (r["normalize"] & _hit_by_mode(key, r["term"], r["mode"]))
    return F.get(F.filter(table, matches), F.lit(0))["place"]


def with_match_index(df: DataFrame, name: str, text, rules: list[Rule], key=None, mode: str | None = None) -> DataFrame:
    """``df`` with :func:`match_index` as the column ``name``.

    A long list is joined with the distinct texts through an index of its terms'
    pieces, so that no text is compared with every term.
    """
    if len(rules) <= LONGEST_CHAIN:
        return df.withColumn(name, match_index(text, rules, key, mode))
    text, key = col(text), F.lit(None).cast("string") if key is None else col(key)
    terms = indexed(df.sparkSession, [(r.term, i, mode or r.mode, r.normalize) for i, r in enumerate(rules)],
                    "term string, place int, mode string, normalize boolean")
    texts = df.select(text.alias("_text"), key.alias("_key")).where("_text is not null").distinct()
    term, how = F.col("term"), F.col("mode")
    hit = _hit_by_mode(F.col("_text"), term, how) | (F.col("normalize") & F.coalesce(_hit_by_mode(F.col("_key"), term, how), F.lit(False)))
    first = term_hits(texts, ["_text", "_key"], terms).where(hit).groupBy("_text", "_key").agg(F.min("place").alias("_place"))
    found = df.join(first, (text == F.col("_text")) & key.eqNullSafe(F.col("_key")), "left")
    return found.withColumn(name, F.col("_place")).drop("_text", "_key", "_place")


def constant(rows: list[dict], fields: str) -> Column:
    """An array of structs as one constant of the plan, however long."""
    return F.from_json(F.lit(json.dumps(rows, ensure_ascii=False)), f"array<struct<{re.sub(r' (?=[a-z]+(,|$))', ':', fields)}>>")


def pick(index: Column, values: list) -> Column:
    """Look up ``values[index]`` for an index from :func:`match_index`."""
    if not values:
        return F.lit(None).cast("string")
    if len(values) > LONGEST_CHAIN:
        return F.get(F.from_json(F.lit(json.dumps(values, ensure_ascii=False)), "array<string>"), index)
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def first_term(text, rules: list[Rule], key=None, mode=None) -> Column:
    return pick(match_index(text, rules, key, mode), [r.term for r in rules])


def any_match(text, rules: list[Rule], key=None, mode=None) -> Column:
    return match_index(text, rules, key, mode).isNotNull()


def employer_class(company, rules: list[Rule], index: Column | None = None, placeholder: str = "Unknown Company"):
    """(reason, term) of the first tiered employer rule, null for the placeholder.
    ``index`` tells which rule that is, if it is known."""
    idx = match_index(F.lower(col(company)), rules, key=employer_key(company)) if index is None else index
    idx = F.when(col(company) != F.lit(placeholder), idx)
    return pick(idx, [r.reason for r in rules]), pick(idx, [r.term for r in rules])
