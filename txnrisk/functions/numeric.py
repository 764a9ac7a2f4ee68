"""Exact rounding and money conversion.

Shares and scores are rounded half away from zero in integer arithmetic, so
that no binary fraction can tip a value that lies exactly on a half.
For ``n >= 0`` and ``d > 0``, half-up ``n / d`` is ``(2n + d) div 2d``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.context import Policy

# Exact integer arithmetic wide enough for sums over billions of rows.
_WIDE = "decimal(38,0)"


def _wide(c: Column) -> Column:
    return c.cast(_WIDE)


def div_half_up(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer.

    Both are integral; the denominator must be positive. Null when the
    denominator is null or zero.
    """
    n = _wide(numerator)
    d = _wide(denominator)
    top = (F.abs(n) * 2 + d).cast(_WIDE)
    bottom = (d * 2).cast(_WIDE)
    # Floor division in exact decimals: the remainder makes the quotient whole.
    rounded = ((top - top % bottom) / bottom).cast(_WIDE)
    signed = F.when(n < 0, -rounded).otherwise(rounded)
    return F.when(d > 0, signed)


def percentage_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 places, as a double."""
    hundredths = div_half_up(_wide(part) * 10000, whole)
    return (hundredths.cast("double") / F.lit(100.0)).cast("double")


def percentage_hundredths(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` in hundredths of a percent, rounded half up."""
    return div_half_up(_wide(part) * 10000, whole)


def usd_amount(amount: Column, currency: Column, policy: Policy) -> Column:
    """Exact USD value: amount times the currency's rate; other codes at 1:1."""
    expr = None
    for code, rate in policy.usd_rates.items():
        branch = amount * F.lit(Decimal(rate))
        expr = F.when(currency == F.lit(code), branch) if expr is None else expr.when(currency == F.lit(code), branch)
    if expr is None:
        return amount
    return expr.otherwise(amount)


def usd_cents(amount: Column, currency: Column, policy: Policy) -> Column:
    """USD value rounded half away from zero to cents, as decimal(18,2)."""
    return F.round(usd_amount(amount, currency, policy), 2).cast("decimal(18,2)")
