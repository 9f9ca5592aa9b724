"""Ratios and sums with the edge-case handling that features need. Arguments are SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def relative_change(value: str, previous: str) -> Column:
    """Compute ``(value - previous) / previous`` with floating-point division-by-zero semantics.

    A change from zero gives a signed infinity and zero to zero gives NaN. Spark's own division
    would raise, or return null and cause the row to be dropped. Adding zero normalizes -0.0 to 0.0.
    """
    return expr(
        f"if({previous} = 0, signum({value}) * double('Infinity'),"
        f" ({value} - {previous}) / {previous} + 0D)"
    )


def is_finite(value: str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return expr(f"coalesce(abs({value}) < double('Infinity'), false)")


def finite(value: str, bound: float, fill_value: float) -> Column:
    """Cast to double, replace NaN with 0 and null with ``fill_value``, and clip to +/-``bound``."""
    imputed_sql = f"nanvl(coalesce(double({value}), {fill_value!r}D), 0D)"
    return expr(f"greatest(-{bound!r}D, least({bound!r}D, {imputed_sql}))")


def cast_money_sql(amount: str) -> str:
    """Return SQL that casts a double amount to decimal, so sums do not depend on row order."""
    return f"CAST({amount} AS DECIMAL(26, 6))"


def money_total(amount: str) -> Column:
    """Sum double amounts using exact decimal arithmetic, returning 0 if there are none."""
    return expr(f"double(coalesce(sum({cast_money_sql(amount)}), 0))")
