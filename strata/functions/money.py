"""Exact monetary arithmetic. Arguments are column names or SQL expressions.

Amounts are passed as doubles, but are not summed or rounded as doubles: floating-point error would make totals depend
on row order and round 2.675 down to 2.67. Each double is interpreted as its decimal string representation. Results are
rounded once, to the cent, using HALF_UP (ties away from zero).

Totals, means and ratios never fail on finite amounts. Values that overflow a 38-digit decimal fall back to double
arithmetic; at that magnitude the inputs have no cent precision anyway.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough scale to preserve every digit of any amount of one cent or more.
_AMOUNT_TYPE = "decimal(38,18)"
# Amounts below _EVERYDAY are summed as 64-bit cents (safe for 900 billion rows); from _VAST upwards, as doubles.
_EVERYDAY, _VAST = "1e5", "1e24"


def amount_sort_key(amount: str) -> Column:
    """Return a 64-bit sort key for a rounded amount: cents, or the packed exponent and significand from 1e15 up."""
    magnitude = f"least(abs({amount}), {sys.float_info.max})"
    exponent = f"(rint(log2({magnitude})) - int({magnitude} < pow(2, rint(log2({magnitude})))))"
    bits = f"shiftleft(bigint({exponent}), 52) + bigint({magnitude} / pow(2, {exponent} - 52))"
    return F.expr(
        f"if(abs({amount}) >= 1e15, if(({amount}) < 0, -1, 1) * ({bits}), bigint({_cents_sql(amount)}))"
    )


def divide_rounded(numerator: str, denominator: str) -> Column:
    """Divide integers, rounding HALF_UP to a whole decimal; null for a zero divisor or a numerator over 31 digits."""
    dividend = f"try_cast({numerator} AS decimal(31,0))"
    divisor = f"cast({denominator} AS decimal(19,0))"
    return F.expr(
        f"{_abs_divide_rounded_sql(dividend, divisor)} * cast(sign({dividend}) * sign({divisor}) AS decimal(1,0))"
    )


def exact_product(quantity: str, price: str) -> Column:
    """Multiply an integer quantity by a price as a decimal; null if the integer part exceeds 20 digits."""
    return F.expr(f"try_cast({_exact_product_sql(quantity, price)} AS {_AMOUNT_TYPE})")


def line_amount(quantity: str, price: str) -> Column:
    """Return quantity times price, rounded to the cent.

    This runs once per fact row, so typical prices use a 64-bit fast path and only the rest use slower decimal math.
    """
    use_fast_path, product_micros = _fast_product_sql(quantity, price)
    rounded = (
        f"double(try_cast({_exact_product_sql(quantity, price)} AS decimal(38,2)))"
    )
    fallback = f"coalesce({rounded}, ({quantity}) * ({price}))"
    return F.expr(
        f"if({use_fast_path}, {_divide_rounded_sql(product_micros, '10000')} / 100, {fallback})"
    )


def split_by_magnitude(amount: str) -> dict[str, Column]:
    """Split rounded amounts into three columns by magnitude so sums cannot overflow. See `combine_partial_sums`."""
    return {
        name: F.expr(expr) for name, expr in _split_by_magnitude_sql(amount).items()
    }


def combine_partial_sums() -> Column:
    """Add up the summed `split_by_magnitude` columns, which must keep their names; null if all amounts were null."""
    return F.expr(_combine_partial_sums_sql(*_split_by_magnitude_sql("")))


def total(amount: str) -> Column:
    """Aggregate: return the exact sum of rounded amounts, or null if all are null."""
    return F.expr(total_sql(amount))


def total_sql(amount: str) -> str:
    """Return `total` as a SQL expression string for use in views."""
    return _combine_partial_sums_sql(
        *(f"sum({expr})" for expr in _split_by_magnitude_sql(amount).values())
    )


def total_cents(amount: str) -> Column:
    """Aggregate: return `total` in decimal cents for further exact arithmetic, or null if it is too large."""
    cents_sum, decimal_sum, double_sum = (
        f"sum({expr})" for expr in _split_by_magnitude_sql(amount).values()
    )
    return F.expr(
        f"if({double_sum} IS NULL, {_decimal_cents_sql(_exact_sum_sql(cents_sum, decimal_sum))}, NULL)"
    )


def total_of_cents(cents: Column, fallback_amount: Column) -> Column:
    """Aggregate: sum decimal `cents` into an amount, using `fallback_amount` where `cents` is null. Defaults to 0."""
    exact_sum = (F.sum(cents) * F.expr("0.01")).cast("double")
    return F.zeroifnull(exact_sum) + F.zeroifnull(
        F.sum(F.when(cents.isNull(), fallback_amount))
    )


def total_of_products(quantity: str, price: str) -> Column:
    """Aggregate: return the sum of quantity times price, rounded once at the end."""
    use_fast_path, product_micros = _fast_product_sql(quantity, price)
    fast_product = (
        f"cast(cast({product_micros} AS decimal(16,0)) * 0.000001 AS {_AMOUNT_TYPE})"
    )
    exact_sum = f"try_sum(if({use_fast_path}, {fast_product}, try_cast({_exact_product_sql(quantity, price)} AS {_AMOUNT_TYPE})))"
    approx_product = f"({quantity}) * ({price})"
    return F.expr(
        f"if(sum(abs({approx_product})) < 1e19, double(round({exact_sum}, 2)), sum({approx_product}))"
    )


def mean(value: str) -> Column:
    """Aggregate: return the rounded mean, ignoring null, infinite and NaN values."""
    finite_value = f"if(abs({value}) < double('inf'), {value}, NULL)"
    exact_sum = f"try_sum(try_cast({finite_value} AS {_AMOUNT_TYPE}))"
    # Truncate to free up precision for the division. This is safe: rounding ties only occur at sums in whole thousandths.
    truncated_sum = f"if({exact_sum} < 0, ceil({exact_sum}, 3), floor({exact_sum}, 3))"
    rounded_mean = (
        f"double(round({truncated_sum} / nullifzero(count({finite_value})), 2))"
    )
    return F.expr(
        f"if(sum(abs({finite_value})) < 1e19, {rounded_mean}, avg({finite_value}))"
    )


def divide_by_count(amount: str, count: str) -> Column:
    """Divide a rounded amount by a count and round to the cent; null if the count is 0."""
    return F.expr(
        f"coalesce({_hundredths_sql(_cents_sql(amount), count)}, try_divide({amount}, {count}))"
    )


def difference(amount: str, base: str) -> Column:
    """Subtract one rounded amount from another, exact to the cent."""
    return F.expr(
        f"coalesce(double(({_cents_sql(amount)} - {_cents_sql(base)}) * 0.01), ({amount}) - ({base}))"
    )


def percent_change(amount: str, base: str) -> Column:
    """Return the percent change between two rounded amounts, to two decimal places; null if `base` is 0."""
    exact_percent = _hundredths_sql(
        f"({_cents_sql(amount)} - {_cents_sql(base)}) * 10000", _cents_sql(base)
    )
    return F.expr(
        f"coalesce({exact_percent}, try_divide(({amount}) - ({base}), {base}) * 100)"
    )


def _fast_product_sql(quantity: str, price: str) -> tuple[str, str]:
    """Return SQL for the fast-path condition and for quantity times price in integer micros (millionths)."""
    price_micros = f"rint(({price}) * 1e6)"
    product_micros = f"{price_micros} * ({quantity})"
    return (
        f"{price_micros} / 1e6 = ({price}) AND abs({product_micros}) < 1e15",
        f"bigint({product_micros})",
    )


def _exact_product_sql(quantity: str, price: str) -> str:
    """Return SQL for the exact product as a string. At most 18 price digits times 19 quantity digits fits a decimal."""
    significand = f"substring_index(string(double({price})), 'E', 1)"
    exponent = (
        f"zeroifnull(try_cast(split_part(string(double({price})), 'E', 2) AS int))"
    )
    unscaled_product = f"try_cast(replace({significand}, '.') AS decimal(18,0)) * cast({quantity} AS decimal(19,0))"
    return f"concat(string({unscaled_product}), 'E', string({exponent} - length(split_part({significand}, '.', 2))))"


def _cents_sql(amount: str) -> str:
    fast_path = f"cast(bigint(rint(({amount}) * 100)) AS decimal(28,0))"
    return f"if(abs({amount}) < 1e12, {fast_path}, {_decimal_cents_sql(amount)})"


def _decimal_cents_sql(amount: str) -> str:
    return f"try_cast(try_cast({amount} AS decimal(28,2)) * 100 AS decimal(28,0))"


def _split_by_magnitude_sql(amount: str) -> dict[str, str]:
    magnitude = f"abs({amount})"
    return {
        "everyday_cents": f"if({magnitude} < {_EVERYDAY}, bigint(rint(({amount}) * 100)), NULL)",
        "large_amount": f"if({magnitude} >= {_EVERYDAY} AND {magnitude} < {_VAST}, cast({amount} AS decimal(26,2)), NULL)",
        "vast_amount": f"if({magnitude} >= {_VAST}, {amount}, NULL)",
    }


def _exact_sum_sql(cents_sum: str, decimal_sum: str) -> str:
    return f"cast(zeroifnull({cents_sum}) AS decimal(19,0)) * 0.01 + zeroifnull({decimal_sum})"


def _combine_partial_sums_sql(cents_sum: str, decimal_sum: str, double_sum: str) -> str:
    return f"if({cents_sum} IS NULL AND {decimal_sum} IS NULL, {double_sum}, double({_exact_sum_sql(cents_sum, decimal_sum)}) + zeroifnull({double_sum}))"


def _divide_rounded_sql(numerator: str, denominator: str) -> str:
    doubled_quotient = f"(({numerator}) * 2 DIV nullifzero({denominator}))"
    return f"({doubled_quotient} - {doubled_quotient} DIV 2)"


def _abs_divide_rounded_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the rounded absolute quotient of large integers. Subtracting the remainder keeps it exact."""
    dividend = f"(abs({numerator}) * 2 + abs({denominator}))"
    divisor = f"(abs(nullifzero({denominator})) * 2)"
    return f"cast(({dividend} - {dividend} % {divisor}) / {divisor} AS decimal(34,0))"


def _hundredths_sql(numerator: str, denominator: str) -> str:
    """Return SQL for the quotient of large integers, rounded to the nearest integer and then divided by 100."""
    return f"(double({_abs_divide_rounded_sql(numerator, denominator)} * 0.01) * sign({numerator}) * sign({denominator}) + 0D)"
