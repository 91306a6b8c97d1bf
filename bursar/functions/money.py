"""Column expressions for money: derived totals, balances and exact decimal rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(20,2)"


def fee_total(prefix: str = "") -> Column:
    """Sum of the four fee components of a fee row; NULL if any component is NULL."""
    return (F.col(f"{prefix}tuition_fee") + F.col(f"{prefix}lab_fee")
            + F.col(f"{prefix}library_fee") + F.col(f"{prefix}exam_fee"))


def balance(total: str = "total_fee", paid: str = "amount_paid") -> Column:
    """What is still owed on a due: total minus paid, NULL if either is NULL. decimal(11,2)."""
    return F.col(total) - F.col(paid)


def rate(numerator: Column, denominator: Column, places: int, precision: int = 10) -> Column:
    """numerator x 100 / denominator, rounded half away from zero.

    Exact decimal arithmetic; NULL when the denominator is 0 or NULL, where plain division
    would raise under ANSI mode.
    """
    # A narrow literal keeps the quotient's scale high (about 14 places), so rounding to
    # ``places`` acts on the exact value rather than on an already rounded one.
    # Sums come as decimal(38,2) or so, which would leave six places only.
    hundred = F.lit(100).cast("decimal(3,0)")
    ratio = F.try_divide(numerator.cast(SUM_TYPE) * hundred, denominator.cast(SUM_TYPE))
    return F.round(ratio, places).cast(f"decimal({precision},{places})")


def mean(total: Column, count: Column, places: int, precision: int) -> Column:
    """total / count rounded half away from zero; NULL for an empty group.

    Dividing the decimal sum directly keeps about 20 places before the final rounding, where
    ``avg`` would first round to 6.
    """
    return F.round(F.try_divide(total.cast(SUM_TYPE), count.cast("decimal(20,0)")), places).cast(
        f"decimal({precision},{places})")
