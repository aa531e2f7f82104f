"""Purchase validation and price parsing for commerce events."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, when

# Exclusive bounds of the high-spender price band. Amounts at or above the ceiling are treated as data errors.
HIGH_PRICE_FLOOR = 10_000_000
PRICE_CEILING = 90_000_000

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also accept
# 'NaN', 'Infinity', '12d' and hexadecimal floats.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_valid_purchase() -> Column:
    """Check whether an event is a purchase with a device ID and a platform. Filters treat a null result as false."""
    return (
        (col("event_name") == "purchase")
        & (col("deviceid") != "-")
        & (col("platform") != "null")
    )


def parse_price(price: Column) -> Column:
    """Parse a price string as a double, returning null if it is not a decimal number."""
    return when(price.rlike(DECIMAL_PATTERN), price.try_cast("double"))


def in_price_band(
    amount: Column, low: float = HIGH_PRICE_FLOOR, high: float = PRICE_CEILING
) -> Column:
    """Check whether a numeric amount is strictly between `low` and `high`."""
    return (amount > low) & (amount < high)


def spend_amount(price: Column) -> Column:
    """Return a purchase's contribution to spend: its price rounded down, or 0 if invalid or out of range."""
    amount = parse_price(price)
    return floor(when(in_price_band(amount, low=0), amount).otherwise(0))
