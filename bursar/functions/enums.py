"""Enum handling on plain string columns: matching, canonical spelling and declaration order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose(col: Column) -> Column:
    """The comparison form of an enum value: case folded, trailing blanks dropped.

    Leading blanks are kept, so ``' Cash'`` matches nothing.
    """
    return F.lower(F.rtrim(col))


def canonical(col: Column, domain: list[str]) -> Column:
    """The canonical spelling that ``col`` matches ignoring case and trailing blanks, else NULL."""
    expr = F.lit(None).cast("string")
    for value in reversed(domain):
        expr = F.when(loose(col) == F.lit(value.lower()), F.lit(value)).otherwise(expr)
    return expr


def in_domain(col: Column, domain: list[str]) -> Column:
    """True where the value matches a domain value ignoring case and trailing blanks."""
    return loose(col).isin([v.lower() for v in domain])


def declared_order(col: Column, domain: list[str]) -> Column:
    """Sort key giving the declaration order of an enum; values outside the domain sort last."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in domain]), col),
                      F.lit(len(domain) + 1))
