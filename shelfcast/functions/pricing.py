"""Price and promotion features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the promotion field that indicate an active promotion.
PROMOTION_TRUE_VALUES = ("1", "yes", "Yes", "YES", "true", "True")


def price_gap() -> Column:
    """Return the store's price minus the competitor's price."""
    return F.col("price") - F.col("competitor_pricing")


def price_position() -> Column:
    """Label the price ``cheaper``, ``equal`` or ``dearer`` relative to the competitor's; null if either is null."""
    price = F.col("price")
    competitor = F.col("competitor_pricing")
    return (
        F.when(price < competitor, "cheaper")
        .when(price == competitor, "equal")
        .when(price > competitor, "dearer")
    )


def promo_from_text(field: Column) -> Column:
    """Return 1 for an exact match in ``PROMOTION_TRUE_VALUES`` and 0 for anything else, including null."""
    return F.when(field.cast("string").isin(*PROMOTION_TRUE_VALUES), 1).otherwise(0)


def promo_from_number(field: Column) -> Column:
    """Parse the trimmed field as an integer, returning null for values such as ``Yes`` or ``1.0``."""
    text = F.trim(field.cast("string"))
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))
