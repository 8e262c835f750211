"""Pay parsing and formatting as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions.text import col, filled

# A run of digits and commas holding at least one digit, with optional decimals.
AMOUNT = r"[0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?"
# The same without decimals (feeds that quote whole amounts).
WHOLE_AMOUNT = r"[0-9,]*[0-9][0-9,]*"


def to_number(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").try_cast("double")


def salary_range(text) -> Column:
    """(salary_min, salary_max, salary_period) from free pay text.

    Every amount in the text counts; the minimum and maximum are the least and
    greatest of them. "K" is not a multiplier. The period is hour (hour, hr),
    month (mo), week (week, wk), else year. No amount gives three nulls.
    """
    text = col(text)
    amounts = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(AMOUNT), 0),
                          to_number)
    lo, hi = F.array_min(amounts), F.array_max(amounts)
    low = F.lower(text)
    period = (F.when(low.contains("hour") | low.contains("hr"), "hour")
              .when(low.contains("mo"), "month")
              .when(low.contains("week") | low.contains("wk"), "week")
              .otherwise("year"))
    has = F.coalesce(F.size(amounts) > 0, F.lit(False))
    return F.struct(F.when(has, lo).alias("salary_min"), F.when(has, hi).alias("salary_max"),
                    F.when(has, period).alias("salary_period"))


def numeric_or_text_pay(text, smin, smax) -> Column:
    """Numeric annual pay where a posting has any, else what its pay text says."""
    smin, smax = col(smin), col(smax)
    numeric = F.struct(smin.alias("salary_min"), smax.alias("salary_max"), F.lit("year").alias("salary_period"))
    return F.when(smin.isNull() & smax.isNull(), salary_range(text)).otherwise(numeric)


def leading_salary(text) -> Column:
    """(salary_min, salary_max): the first amount, and the first one after a hyphen."""
    text = col(text)
    first = F.regexp_extract(text, f"({WHOLE_AMOUNT})", 1)
    after = F.regexp_extract(text, f"-[\\s$]*({WHOLE_AMOUNT})", 1)
    return F.struct(F.when(first != "", to_number(first)).alias("salary_min"),
                    F.when(after != "", to_number(after)).alias("salary_max"))


# "$a", optionally "- $b", optionally a unit word, also after per / a / "/". Only
# whole words are units: "$25 hour" is hourly pay, "$25 hourly" names no unit.
MINED = (r"(?i)\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?)"
         r"(?:\s*-\s*\$([0-9,]*[0-9][0-9,]*(?:\.[0-9]+)?))?"
         r"(?:\s*(?:(?:per|an|a|/)\s*)?(hour|hr|year|month|week|day)s?\b)?")


def _mined_from(text: Column) -> Column:
    a = F.regexp_extract(text, MINED, 1)
    b = F.regexp_extract(text, MINED, 2)
    unit = F.lower(F.regexp_extract(text, MINED, 3))
    period = (F.when(unit.isin("hour", "hr"), "hourly").when(unit == "day", "daily")
              .when(unit == "week", "weekly").when(unit == "month", "monthly")
              .otherwise("yearly"))
    lo = F.when(a != "", to_number(a))
    hi = F.when(b != "", to_number(b)).otherwise(lo)
    return F.struct(lo.alias("salary_min"), hi.alias("salary_max"),
                    F.when(a != "", period).otherwise("yearly").alias("salary_period"),
                    F.lit("USD").alias("salary_currency"))


def mined_salary(highlights, description) -> Column:
    """Pay from the last matching Compensation highlight block, else the description."""
    blocks = F.filter(col(highlights), lambda h: F.coalesce(h["title"].contains("Compensation"),
                                                            F.lit(False)))
    texts = F.transform(blocks, lambda h: F.array_join(h["items"], " "))
    matching = F.filter(texts, lambda t: t.rlike(MINED))
    source = F.when(F.size(matching) > 0, F.try_element_at(matching, F.lit(-1))).otherwise(
        F.coalesce(col(description), F.lit("")))
    return _mined_from(source)


def _group(x: Column) -> Column:
    return F.format_number(F.floor(x + 0.5), 0)


def salary_label(text, smin, smax, stype, currency) -> Column:
    """Readable pay: the feed's own text, else "$a - $b a year" built from numbers."""
    text, smin, smax, stype, currency = map(col, (text, smin, smax, stype, currency))
    has_min = smin.isNotNull() & (smin != 0)
    has_max = smax.isNotNull() & (smax != 0)
    prefix = F.when(currency.isNull() | (currency == "USD"), F.lit("$")).otherwise(
        F.concat(currency, F.lit(" ")))
    pmin, pmax = F.concat(prefix, _group(smin)), F.concat(prefix, _group(smax))
    body = (F.when(has_min & has_max, F.concat(pmin, F.lit(" - "), pmax))
            .when(has_min, pmin)
            .when(has_max, F.concat(F.lit("Up to "), pmax)))
    unit = (F.when(stype == "yearly", " a year").when(stype == "hourly", " an hour")
            .when(stype == "monthly", " a month").otherwise(""))
    built = F.coalesce(F.concat(body, unit), F.lit(""))
    return F.when(filled(text), text).otherwise(built)


def plain_number(x) -> Column:
    """A number as text without grouping or a trailing ".0": 75000, 18.5."""
    x = col(x)
    return F.when(x == F.floor(x), F.floor(x).cast("bigint").cast("string")).otherwise(
        F.regexp_replace(F.call_function("format_number", x, F.lit("0.##########")), ",", ""))


def stored_salary(smin, smax, stype, currency) -> Column:
    """"USD 75000 - 90000 yearly" when both bounds are non-zero, else ''."""
    smin, smax, stype, currency = map(col, (smin, smax, stype, currency))
    both = smin.isNotNull() & smax.isNotNull() & (smin != 0) & (smax != 0)
    text = F.concat(F.coalesce(currency, F.lit("USD")), F.lit(" "), plain_number(smin),
                    F.lit(" - "), plain_number(smax), F.lit(" "), F.coalesce(stype, F.lit("")))
    return F.when(both, text).otherwise(F.lit(""))


# Pay phrases in a lower-cased snippet, tried in this order.
PHRASE_AMOUNT = r"\$[0-9,]+(?:\.[0-9]+)?k?"
PHRASES = [
    (f"({PHRASE_AMOUNT}\\s*-\\s*{PHRASE_AMOUNT})", 1),
    (f"({PHRASE_AMOUNT}\\s*to\\s*{PHRASE_AMOUNT})", 1),
    (f"({PHRASE_AMOUNT}\\s*(?:/|per)\\s*(?:hour|hr|year|yr|month))", 1),
    (f"salary:\\s*({PHRASE_AMOUNT})", 1),
    (f"pay:\\s*({PHRASE_AMOUNT})", 1),
]


def salary_phrase(snippet) -> Column:
    """The first pay phrase of a snippet, in pattern order, else null."""
    s = F.lower(col(snippet))
    out = None
    for pattern, group in PHRASES:
        hit = F.regexp_extract(s, pattern, group)
        branch = F.when(hit != "", hit)
        out = branch if out is None else F.coalesce(out, branch)
    return out
