"""Monetary aggregations that do not depend on the order in which Spark sums the rows.

Prices are doubles, and a sum of doubles varies in its last digits from run to run. Integers, however,
sum exactly in a double (up to 2**53), so amounts are summed as cents. This is as deterministic as
decimal arithmetic and as fast as floating point. Amounts with fractional cents are not rounded:
they are summed with ordinary floating-point precision.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def revenue() -> Column:
    """Sum quantity times unit price over sale lines. Returns null if no line has both."""
    return F.sum(line_cents()) / 100


def line_revenue() -> Column:
    """Return quantity times unit price for one sale line."""
    return line_cents() / 100


def sum_money(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum monetary amounts, such as pre-aggregated revenues, as an aggregate or over a window."""
    total_cents = F.sum(to_cents(amount))
    return (total_cents if over is None else total_cents.over(over)) / 100


def divide_money(amount: Column, count: Column) -> Column:
    """Divide `amount` by `count`, rounding to the cent with ties away from zero. Returns null if `count` is 0."""
    return F.round(F.try_divide(to_cents(amount), count)) / 100


def to_cents(amount: Column | str) -> Column:
    """Convert `amount` to cents, without floating-point error if it is a whole number of cents."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    rounded_cents = F.rint(amount * 100)
    return F.when(rounded_cents / 100 == amount, rounded_cents).otherwise(amount * 100)


def line_cents() -> Column:
    """Return quantity times unit price for one sale line, in cents."""
    return F.col("quantidade") * to_cents("preco_unitario")
