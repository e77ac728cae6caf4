"""Money rules of the two marts, as exact decimal column expressions.

No Python float ever enters these expressions: one float literal would turn a decimal
expression into a double. Rounding is half up, done once, by the cast to ``decimal(14,2)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
AMOUNT = "decimal(19,5)"

# Share of sales kept as the processing fee, for restaurants and couriers alike.
PROCESSING_FEE = Decimal("0.25")
# Share of tips paid out to the courier.
TIP_SHARE = Decimal("0.95")

# Courier payout tiers: (rating strictly below, percent of sales, floor per order).
# The last tier has no upper bound.
COURIER_TIERS = (
    (Decimal("4"), 5, Decimal("100")),
    (Decimal("4.5"), 7, Decimal("150")),
    (Decimal("4.9"), 8, Decimal("175")),
    (None, 10, Decimal("200")),
)


def dec(value: str | Decimal) -> Column:
    return F.lit(Decimal(value))


def to_money(c: Column) -> Column:
    """Round half up to two places."""
    return c.cast(MONEY)


def amount(text: Column) -> Column:
    """A JSON number read as text (quoted or not) as ``decimal(19,5)``; NULL if not a number."""
    return text.try_cast(AMOUNT)


def processing_fee(total: Column, share: Decimal = PROCESSING_FEE) -> Column:
    return total * dec(share)


def restaurant_reward(total: Column, bonus_paid: Column, share: Decimal = PROCESSING_FEE) -> Column:
    """What the restaurant is owed: sales less the fee and the bonus its customers paid with.
    Bonus granted is reported but not deducted, so the reward can be negative."""
    return total * dec(Decimal(1) - share) - bonus_paid


def _tier_pick(rate_sum: Column, pairs: Column, pick: int, tiers=COURIER_TIERS) -> Column:
    """Tier value chosen by the *unrounded* mean rating ``rate_sum / pairs``.

    Compared as ``100 * rate_sum < (100 * bound) * pairs`` in long integers, so the boundary test
    is exact: no rounded quotient, and no wide decimal product whose scale Spark would cut."""
    expr = None
    for bound, pct, floor in tiers:
        value = F.lit(pct) if pick == 1 else dec(floor)
        if bound is None:
            expr = value if expr is None else expr.otherwise(value)
        else:
            hundredths = int(bound * 100)
            cond = rate_sum.cast("long") * F.lit(100) < pairs.cast("long") * F.lit(hundredths)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def tier_percent(rate_sum: Column, pairs: Column, tiers=COURIER_TIERS) -> Column:
    return _tier_pick(rate_sum, pairs, 1, tiers)


def tier_floor(rate_sum: Column, pairs: Column, tiers=COURIER_TIERS) -> Column:
    return _tier_pick(rate_sum, pairs, 2, tiers)


def courier_payout(total: Column, orders: Column, percent: Column, floor: Column) -> Column:
    """max(percent% of the month's sales, floor x orders). This equals max(pct x mean order, floor)
    x orders: the floor applies to the month's mean order, not to each order."""
    return F.greatest(total * percent.cast("decimal(5,0)") / dec("100"), floor * orders.cast("decimal(20,0)"))


def mean_rating(rate_sum: Column, pairs: Column) -> Column:
    """Mean rating rounded half up to two places, computed exactly in integer hundredths:
    (200 * sum + pairs) div (2 * pairs). A decimal quotient would round once at six places and
    could then round the wrong way at two."""
    s = rate_sum.cast("long")
    n = pairs.cast("long")
    num = F.lit(200) * s + n
    den = F.lit(2) * n
    hundredths = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    return (hundredths / dec("100")).cast("decimal(3,2)")
