"""Exact monetary arithmetic. All amounts are decimals."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, when

from recordloom.functions.rules import decode, is_not_true
from recordloom.functions.text import ascii_upper, is_blank, trim

TOTAL_TYPE = "decimal(38,2)"
MAX_RATE_SCALE = 7
USUAL_PLACES, MAX_PLACES = 2, 8
# Currencies that do not use the default two decimal places.
CURRENCY_DECIMAL_PLACES = {"JPY": 0, "KWD": 3}


def round_half_even(amount: Column, places: int = 2) -> Column:
    """Apply banker's rounding: 2.345 becomes 2.34 and 2.355 becomes 2.36. A plain cast would round half up."""
    return bround(amount, places).cast(f"decimal({16 + places},{places})")


def get_decimal_places(currency: Column, places: Mapping[str, int]) -> Column:
    """Look up a currency's number of decimal places in ``places``, defaulting to two."""
    if not all(0 <= scale <= MAX_PLACES for scale in places.values()):
        raise ValueError(
            f"a currency has 0 to {MAX_PLACES} decimal places, not {dict(places)}"
        )
    return (
        coalesce(decode(currency, places), lit(USUAL_PLACES))
        if places
        else lit(USUAL_PLACES)
    )


def to_minor_units(
    amount: Column, currency: Column, places: Mapping[str, int]
) -> Column:
    """Convert an amount to a whole number of its currency's minor units, rounding half to even."""
    amounts_by_scale = (
        when(
            get_decimal_places(currency, places) == scale,
            (bround(amount, scale) * 10**scale).cast("decimal(26,0)"),
        )
        for scale in sorted({USUAL_PLACES, *places.values()})
    )
    return coalesce(*amounts_by_scale)


def currency_code(typed: Column) -> Column:
    """Trim and uppercase a raw currency code, returning null unless it is three ASCII letters."""
    return when(trim(typed).rlike(r"\A[A-Za-z]{3}\z"), ascii_upper(trim(typed)))


def currency_error_conditions(currency: Column) -> dict[str, Column]:
    """Return the validation error conditions for a raw currency code, in priority order."""
    return {
        "blank_currency": is_blank(currency),
        "bad_currency": currency_code(currency).isNull(),
    }


def money_error_conditions(amount: Column, currency: Column) -> dict[str, Column]:
    """Return the validation error conditions for a raw amount and currency. The sign is checked before rounding."""
    return {
        "bad_amount": is_not_true(amount >= 0),
        **currency_error_conditions(currency),
    }


def subtotal(unit_amount: Column, quantity: Column) -> Column:
    """Multiply unit price by quantity, with enough precision for any 32-bit quantity."""
    return (unit_amount * quantity).cast(TOTAL_TYPE)


def total_or_zero(total: Column) -> Column:
    """Cast a total to ``TOTAL_TYPE``, replacing null (an empty sum) with zero."""
    return coalesce(total.cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def tax_factor(rate: Decimal) -> Column:
    """Return ``1 + rate`` as an exact decimal literal with the same scale as the rate."""
    if not (rate.is_finite() and 0 <= rate <= 1):
        raise ValueError(f"a tax rate lies between 0 and 1, not {rate}")
    if rate.as_tuple().exponent < -MAX_RATE_SCALE:
        raise ValueError(
            f"a tax rate with more than {MAX_RATE_SCALE} places cannot be applied without rounding"
        )
    return lit(1 + rate)
