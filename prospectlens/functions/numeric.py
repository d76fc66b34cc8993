"""Rounding and text formatting of figures, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round the value times 10**digits half to even, then scale back.

    Rounding the scaled binary value (rather than the decimal) keeps the result equal to what a reader of
    the printed figure expects for values like 12.25 -> 12.2 and 12.75 -> 12.8. Infinity and NULL pass.
    """
    scale = float(10**digits)
    x = _col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.rint(x * scale) / scale)


def decimal_text(c: Column | str) -> Column:
    """Shortest decimal form of a double that is already rounded: 15.0 -> '15', 15.50 -> '15.5'.

    Infinity prints as 'Inf' and minus infinity as '-Inf'; NULL stays NULL.
    """
    x = _col(c).cast("double")
    text = F.regexp_replace(F.format_string("%.10f", x), r"\.?0+$", "")
    text = F.when(text == "-0", F.lit("0")).otherwise(text)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x == float("inf"), F.lit("Inf"))
        .when(x == float("-inf"), F.lit("-Inf"))
        .otherwise(text)
    )


def thousands_text(c: Column | str) -> Column:
    """A whole number with thousands separators: 27123 -> '27,123'."""
    return F.format_number(_col(c).cast("long"), 0)


def exponent_text(c: Column | str, digits: int = 3) -> Column:
    """A number of at least 0 with ``digits`` significant digits and an exponent of two digits or more.

    0.0000000123 -> '1.23e-08'. Rounds half to even; 0 has the exponent +00 and NULL stays NULL.
    """
    x = _col(c).cast("double")
    exponent = F.when(x > 0, F.floor(F.log10(x))).otherwise(0)
    # in two steps, since the power alone can overflow for the smallest numbers
    shift = digits - 1 - exponent
    half = F.floor(shift / 2)
    figures = F.rint(x * F.pow(F.lit(10.0), half) * F.pow(F.lit(10.0), shift - half)).cast("long")
    carried = figures >= 10**digits
    figures, exponent = F.when(carried, 10 ** (digits - 1)).otherwise(figures).cast("string"), exponent + carried.cast("int")
    figures = F.rpad(figures, digits, "0")
    mantissa = F.concat(F.left(figures, F.lit(1)), F.lit("."), F.substring(figures, 2, digits - 1)) if digits > 1 else figures
    power = F.abs(exponent).cast("string")
    power = F.when(F.length(power) < 2, F.concat(F.lit("0"), power)).otherwise(power)
    return F.concat(mantissa, F.when(exponent < 0, "e-").otherwise("e+"), power)


def percent_text(fraction: Column | str, digits: int = 1, missing: str | None = "N/A") -> Column:
    """A fraction as a rounded percentage with a '%' sign: 0.5 -> '50%', 0.4523 -> '45.2%'."""
    pct = round_half_even(_col(fraction).cast("double") * 100.0, digits)
    text = F.concat(decimal_text(pct), F.lit("%"))
    if missing is None:
        return text
    return F.coalesce(text, F.lit(missing))
