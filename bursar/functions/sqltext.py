"""Text helpers for the check SQL that states each report's result independently.

The check SQL runs in DuckDB, where decimal division yields a double. To round ratios
exactly, these helpers work on integers: amounts in cents as HUGEINT, rounded half away from
zero with integer division.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A 2-place decimal (or an integer count) as a HUGEINT number of hundredths."""
    return f"CAST(ROUND(({expr}) * 100) AS HUGEINT)"


def ratio(num_c: str, den_c: str, mult: int, places: int, precision: int) -> str:
    """ROUND(num / den * mult, places) half away from zero, as DECIMAL(precision, places).

    ``num_c`` and ``den_c`` are HUGEINT expressions in the same unit. NULL when den is 0/NULL.
    """
    scale = mult * 10 ** places
    q = (f"(SIGN({num_c}) * SIGN({den_c}) * "
         f"((2 * ABS({num_c}) * {scale} + ABS({den_c})) // (2 * ABS({den_c}))))")
    # q is an exact integer count of 10^-places; dividing it as a double and casting back
    # recovers the exact decimal, since the double is within one ulp of it.
    value = f"({q}) / {10 ** places}"
    return (f"CASE WHEN ({den_c}) IS NULL OR ({den_c}) = 0 OR ({num_c}) IS NULL THEN NULL "
            f"ELSE CAST({value} AS DECIMAL({precision},{places})) END")


def pct(num: str, den: str, places: int, precision: int = 10) -> str:
    """num x 100 / den for 2-place decimals or counts, rounded exactly."""
    return ratio(cents(num), cents(den), 100, places, precision)


def mean(total: str, count: str, places: int, precision: int) -> str:
    """total / count for a 2-place decimal total, rounded exactly."""
    return ratio(cents(total), f"CAST(({count}) AS HUGEINT) * 100", 1, places, precision)
