"""Text helpers: whitespace, first-filled fallbacks, employer keys and domains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as JavaScript's trim() sees it: ASCII space and controls, the
# no-break space, the Unicode space separators, line/paragraph separators and
# the byte-order mark.
WS = "[\\s\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace, tabs and no-break spaces included."""
    return F.regexp_replace(col(c), f"^{WS}+|{WS}+$", "")


def lower_strip(c) -> Column:
    return F.lower(strip_ws(c))


def filled(c) -> Column:
    """True when the value is neither null nor the empty string."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank_to_null(c) -> Column:
    c = col(c)
    return F.when(c != F.lit(""), c)


def first_filled(*cols, default=None) -> Column:
    """The first value that is neither null nor ''; ``default`` otherwise."""
    parts = [blank_to_null(c) for c in cols]
    if default is not None:
        parts.append(default if isinstance(default, Column) else F.lit(default))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def first_nonzero(*cols) -> Column:
    """The first number that is neither null nor 0."""
    return F.coalesce(*[F.when(col(c) != 0, col(c)) for c in cols])


def employer_key(c) -> Column:
    """Comparison key of an employer name.

    Lower-cased, ASCII and curly apostrophes removed, whitespace runs made one
    space, then trimmed: "Blue Door’s  Inn " -> "blue doors inn".
    """
    s = F.translate(F.lower(col(c)), "'‘’", "")
    s = F.regexp_replace(s, f"{WS}+", " ")
    return F.regexp_replace(s, "^ | $", "")


def host_of(c) -> Column:
    """Lower-cased host of a link; http:// is assumed when no scheme is given."""
    c = col(c)
    url = F.when(F.lower(c).startswith("http"), c).otherwise(F.concat(F.lit("http://"), c))
    return F.lower(F.regexp_extract(url, "//([^/?#:]*)", 1))


def domain_of(c) -> Column:
    """Bare employer domain of a website or link: host without one leading www.

    "https://WWW.Example.com:8080/a" -> "example.com"; "group.example.com"
    stays; null when there is no host.
    """
    host = F.regexp_replace(host_of(c), "^www\\.", "")
    return F.when(col(c).isNotNull() & (host != ""), host)
