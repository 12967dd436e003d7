"""Column expressions that encode the business rules of the reports.

All of them are Spark built-ins, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw times are zone-less wall-clock text in exactly this shape.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Decimal type of every reported money total, average and rate.
RESULT_DECIMAL = "decimal(38,2)"


def parse_time(text: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text as TIMESTAMP_NTZ; blank, null or other text gives null.

    The shape check keeps date-only or fractional text out, and the cast
    turns impossible dates such as Feb 30 into null without raising.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def month_label(ts: Column) -> Column:
    """`yyyy-MM` of a parsed time, null if the time is null."""
    return F.date_format(ts, "yyyy-MM")


def present(text: Column | str) -> Column:
    """Text is neither null nor ''. Written as `!= ''` so Parquet can take the filter."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & (c != "")


def is_delivered(status: Column | str = "order_status") -> Column:
    c = F.col(status) if isinstance(status, str) else status
    return F.lower(c) == "delivered"


def is_eligible() -> Column:
    """Delivered, with purchase, delivery and estimate texts all present."""
    return (is_delivered()
            & present("order_purchase_timestamp")
            & present("order_delivered_customer_date")
            & present("order_estimated_delivery_date"))


def line_revenue(price: str = "price", freight: str = "freight_value") -> Column:
    """Price plus freight; null when either is null, so the item drops out of a sum."""
    return F.col(price) + F.col(freight)


def category_label(english: str = "product_category_name_english",
                   source: str = "product_category_name") -> Column:
    """English label, else the source category ('' stays ''), else 'unknown'."""
    return F.coalesce(F.col(english), F.col(source), F.lit("unknown"))


def money(total: Column) -> Column:
    """A money sum as decimal(38,2). Sums of 2-place decimals are exact already."""
    return total.cast(RESULT_DECIMAL)


def cents(amount: Column) -> Column:
    """A 2-place decimal amount as whole cents (exact, 38 digits)."""
    return (amount * 100).cast("decimal(38,0)")


def div_round2(numer: Column, denom: Column) -> Column:
    """numer / denom rounded half away from zero to 2 places, exactly.

    Both inputs are exact integers (counts, cents, days). The quotient is
    taken in whole hundredths with integer division, so no intermediate
    decimal or double rounding can move a value across a half-cent tie.
    Null when denom is null or 0.
    """
    n = numer.cast("decimal(38,0)")
    d = F.nullif(denom.cast("decimal(38,0)"), F.lit(0))
    hundredths = F.call_function("div", F.abs(n) * 200 + d, d * 2)
    signed = F.when(n < 0, -hundredths).otherwise(hundredths)
    return (signed.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(RESULT_DECIMAL)


def percent2(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half away from zero to 2 places."""
    return div_round2(part * 100, whole)


def mean2(total: Column, count: Column) -> Column:
    """Mean of integer values from their sum and count, rounded to 2 places."""
    return div_round2(total, count)


def money_mean2(total: Column, count: Column) -> Column:
    """Mean of 2-place money values from their exact sum and count, rounded to cents."""
    return div_round2(cents(total), count * 100)


def ratio2(numer_part: Column, numer_whole: Column,
           denom_part: Column, denom_whole: Column) -> Column:
    """(a/b) / (c/d) = (a*d) / (b*c), rounded to 2 places; null if c is 0."""
    a, b, c, d = (x.cast("decimal(19,0)") for x in (numer_part, numer_whole, denom_part, denom_whole))
    return div_round2(a * d, b * c)
