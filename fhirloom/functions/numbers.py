"""Numbers as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Any two decimals of so many digits are different doubles.
_SURE_DIGITS = 15
_SMALLEST_NORMAL = 2.2250738585072014e-308


def shortest_text(value: Column) -> Column:
    """A double as text with the fewest digits that read back as the same double.

    The notation is that of a plain cast, whose digits are nearly always the
    fewest, but not on every Java version: 2e23 may come as 1.9999999999999998E23.
    Only texts of more than 15 digits, and numbers close to zero, can be too long;
    these are rounded to fewer digits, and the first that reads back is taken.
    """
    text = value.cast("string")

    def rounded(digits: int) -> Column:
        return F.format_string(f"%.{digits - 1}e", value)

    def cut(digits: int) -> Column:
        """Rounded towards zero, since a text that ends in 5 is no longer the number itself."""
        whole = F.format_string("%.17e", value)
        kept = F.regexp_extract(whole, rf"^-?[0-9](?:\.[0-9]{{{digits - 1}}})?", 0)
        return F.concat(kept, F.lit("e"), F.substring_index(whole, "e", -1))

    def reads_back(shorter: Column) -> Column:
        return shorter.try_cast("double") == value

    def first(*digits: int) -> Column:
        return F.get(F.filter(F.array(*[text(n) for n in digits for text in (rounded, cut)]), reads_back), 0)

    tiny = (F.abs(value) < _SMALLEST_NORMAL) & (value != 0)
    long = F.length(F.regexp_replace(F.regexp_replace(text, "E.*$", ""), r"^-?(?:0\.0*)?|\.0$|\.", "")) > _SURE_DIGITS
    found = F.when(tiny, first(*range(1, 18))).when(long, first(*range(_SURE_DIGITS, 18)))

    mantissa = F.regexp_replace(F.substring_index(found, "e", 1), r"(\.[0-9]*?)0+$", "$1")
    mantissa = F.when(F.contains(mantissa, F.lit(".")), mantissa).otherwise(F.concat(mantissa, F.lit(".")))
    mantissa = F.when(F.endswith(mantissa, F.lit(".")), F.concat(mantissa, F.lit("0"))).otherwise(mantissa)
    scientific = F.concat(mantissa, F.lit("E"), F.substring_index(found, "e", -1).cast("int").cast("string"))
    plain = F.regexp_replace(found.cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(found.isNull(), text).when(F.contains(text, F.lit("E")), scientific).otherwise(plain)
