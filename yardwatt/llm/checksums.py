"""Column expressions that validate the check digits of card and account numbers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters."""
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_func: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term_func(digit.try_cast("int"), i)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_sum(F.reverse(extract_digits(value)), luhn_term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check the IBAN checksum: with the first four characters moved to the end, mod 97 must be 1."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def passes_routing_check(value: Column) -> Column:
    """Check the ABA routing checksum: digits weighted 3, 7, 1 must sum to a multiple of ten."""
    weights = F.lit([3, 7, 1])
    return (
        _digit_sum(extract_digits(value), lambda digit, i: digit * weights[i % 3]) % 10
        == 0
    )
