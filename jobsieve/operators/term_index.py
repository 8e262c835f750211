"""Long term lists matched through an index of term pieces.

Every term is filed under one of its pieces, a run of characters that few other
terms have. A text can only hold a term if it holds the term's piece, so texts cut
into pieces are joined with the index and only the pairs that meet are compared
in full. Each distinct text is looked up once.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pieces have the longest of these lengths that fits into the term.
_LENGTHS = (16, 8, 4, 2, 1, 0)


def _pieces(term: str) -> list[str]:
    size = next(length for length in _LENGTHS if length <= len(term))
    return list(dict.fromkeys(term[at:at + size] for at in range(len(term) - size + 1)))


def term_pieces(terms: list[str]) -> list[str]:
    """The piece under which each term is filed: the one that fewest terms have."""
    own = [_pieces(term) for term in terms]
    held = Counter(piece for pieces in own for piece in pieces)
    return [min(pieces, key=held.__getitem__) for pieces in own]


def _runs(text: Column, size: int) -> Column:
    """Every run of ``size`` characters of a text."""
    if not size:
        return F.array(F.lit(""))
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda at: F.substring(text, at, size))
    return F.when(F.length(text) >= size, runs).otherwise(F.array().cast("array<string>"))


def indexed(spark: SparkSession, rows: list[tuple], fields: str) -> DataFrame:
    """A table of terms, each the first field of its row, with the column ``piece``."""
    pieces = term_pieces([row[0] for row in rows])
    return spark.createDataFrame([(*row, piece) for row, piece in zip(rows, pieces, strict=True)], f"{fields}, piece string")


def term_hits(texts: DataFrame, searched: list[str], terms: DataFrame) -> DataFrame:
    """Pairs of a row of ``texts`` and a row of ``terms`` where one of the columns
    ``searched`` may hold the term: all that do, and few that don't.

    ``terms`` comes from :func:`indexed`.
    """
    sizes = {row[0] for row in terms.select(F.length("piece")).distinct().collect()} or {0}
    found = F.array_distinct(F.concat(*[
        _runs(F.coalesce(F.col(name), F.lit("")), size) for name in searched for size in sorted(sizes)]))
    return texts.select("*", F.explode(found).alias("piece")).join(terms, "piece").drop("piece")
