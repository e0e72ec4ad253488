"""Column functions over text: number parsing, number formatting, tokenising.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A decimal number that may also carry an exponent, such as '1e1' or '2.5E-3'.
SCIENTIFIC_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_decimal(c) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_scientific(c) -> Column:
    """The trimmed text as a double when it is a decimal number (exponent allowed)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SCIENTIFIC_DECIMAL), t.try_cast("double"))


def double_text(c) -> Column:
    """Shortest decimal text that reads back as the same double, always with a
    digit after the point ('27.3', '5.0', '0.0001'); NULL stays NULL.

    Spark prints very small and very large doubles in exponent form ('1.0E-4');
    in those the point is moved by the exponent, so that no digit is lost.
    """
    plain = _col(c).cast("string")
    sign = F.when(plain.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.substring_index(plain, "E", 1), "[-.]", ""), "(?<=.)0$", "")
    power = F.substring_index(plain, "E", -1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.concat(sign, F.rpad(digits, power + 1, "0"), F.lit("."),
                     F.when(F.length(digits) > power + 1, F.substr(digits, power + 2)).otherwise("0"))
    return F.when(plain.contains("E"), F.when(power < 0, small).otherwise(whole)).otherwise(plain)


def space_tokens(c) -> Column:
    """Tokens of a text split at every single space, empty tokens dropped."""
    return F.filter(F.split(_col(c), " ", -1), lambda t: t != F.lit(""))


def stop_word_key(token) -> Column:
    """Lower-cased, trimmed, then stripped of every character outside a-z."""
    return F.regexp_replace(F.trim(F.lower(_col(token))), "[^a-z]", "")
