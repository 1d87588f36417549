"""Money parsing, aggregation and formatting. Decimal types keep totals exact to the cent."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtrail.functions import ColumnLike, as_column

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"

_AMOUNT_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z"


def parse_money(text: ColumnLike) -> Column:
    """Parse text like '-1234.5', rounding half away from zero to cents. Return null if invalid.

    A plain cast would also accept padding, exponents and a plus sign, all data entry errors here.
    """
    text = as_column(text)
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def zero_if_null(amount: ColumnLike) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: ColumnLike, where: Column | None = None) -> Column:
    """Sum the amounts in rows that satisfy `where`, returning 0 if there are none."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return zero_if_null(F.sum(filtered_amount)).cast(TOTAL)


def difference(amount: ColumnLike, deduction: ColumnLike) -> Column:
    """Subtract `deduction` from `amount`, using their signs as given, and cast to `TOTAL`."""
    return (as_column(amount) - as_column(deduction)).cast(TOTAL)


def share(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_cents(amount: ColumnLike) -> Column:
    """Convert an amount to whole cents for exact arithmetic."""
    return (as_column(amount) * 100).cast("decimal(28,0)")


def from_cents(cents: ColumnLike) -> Column:
    """Convert whole cents to a `MONEY` amount."""
    return (as_column(cents) * F.lit(Decimal("0.01"))).cast(MONEY)


def round_to_millions(amount: ColumnLike) -> Column:
    """Convert an amount to whole millions, rounding half to even."""
    return F.bround(as_column(amount).cast(TOTAL) * F.lit(Decimal("0.000001")))


def format_units(amount: ColumnLike) -> Column:
    """Format an amount in whole currency units, such as '$ 1,234'. Nulls are preserved."""
    return F.concat(F.lit("$ "), F.format_number(F.bround(amount), 0))


def format_millions(amount: ColumnLike) -> Column:
    """Format an amount in whole millions, such as '$ 1,234M'. Nulls are preserved."""
    return F.concat(format_units(round_to_millions(amount)), F.lit("M"))


def label_with_millions(label: ColumnLike, amount: ColumnLike) -> Column:
    """Append the total in millions to an axis label, as in 'Feb $1,579M'."""
    return F.concat(
        label, F.lit(" $"), F.format_number(round_to_millions(amount), 0), F.lit("M")
    )
