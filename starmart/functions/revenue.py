"""Revenue of order lines.

Revenue is ``unit_price * quantity * (1 - discount)``.  A line with any of
the three missing contributes nothing; a sum over no contributing line is 0.

Two forms are offered.  ``line_revenue`` is plain double arithmetic, used by
the reports.  ``exact_line_revenue`` counts prices and discounts at four
decimal places and quantities as integers in decimal arithmetic, so that a
total does not depend on how the rows were partitioned; the reconciliation
check compares totals for equality and needs that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Together 38 digits, 8 of them decimals: any bigint quantity, and prices below 100 million.
PRICE_TYPE = "decimal(12,4)"
QUANTITY_TYPE = "decimal(19,0)"
SHARE_TYPE = "decimal(5,4)"
TOTAL_TYPE = "decimal(38,2)"


def line_revenue(price: str = "unit_price", quantity: str = "quantity", discount: str = "discount") -> Column:
    """Double revenue of one line; null when any input is null."""
    return F.col(price) * F.col(quantity) * (F.lit(1.0) - F.col(discount))


def gross_revenue(price: str = "unit_price", quantity: str = "quantity") -> Column:
    """Revenue before discount; null when price or quantity is null."""
    return F.col(price) * F.col(quantity)


def revenue_sum(expr: Column | None = None) -> Column:
    """Sum of line revenue, 0.0 when no line contributes."""
    return F.coalesce(F.sum(line_revenue() if expr is None else expr), F.lit(0.0))


def exact_line_revenue(price: str = "unit_price", quantity: str = "quantity", discount: str = "discount") -> Column:
    """Exact decimal revenue of one line (decimal(38,8)); null when any input is null."""
    return (
        F.col(price).cast(PRICE_TYPE)
        * F.col(quantity).cast(QUANTITY_TYPE)
        * (F.lit(1).cast("decimal(1,0)") - F.col(discount).cast(SHARE_TYPE)).cast(SHARE_TYPE)
    )


def exact_total(expr: Column) -> Column:
    """Exact sum rounded half away from zero to cents, 0.00 when empty."""
    return F.round(F.coalesce(F.sum(expr), F.lit(0).cast("decimal(38,8)")), 2).cast(TOTAL_TYPE)
