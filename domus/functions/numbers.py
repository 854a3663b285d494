"""Number parsing from free text, with strict validation before any cast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domus.functions.text import trim_spaces

# A plain decimal: optional sign, digits with an optional fraction ('12.' and '.5'
# allowed), optional exponent.  Anything else ('nan', 'inf', '12d', '0x1p3', '2,5')
# is rejected before Spark's lenient double cast sees it.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters the cleaning code strips from a price before parsing: upper-case
# ASCII letters, spaces and commas.
PRICE_STRIP = "[A-Z ,]"

# The documented price rule also strips currency symbols (Unicode category Sc).
PRICE_STRIP_SYMBOLS = r"[A-Z ,\p{Sc}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal_text(c) -> Column:
    """The trimmed text when it is a plain decimal number, else NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t)


def finite(c) -> Column:
    """The double when it is finite; an overflow to infinity gives NULL."""
    d = _col(c)
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def safe_double(c) -> Column:
    """Parse a plain decimal as a double; invalid or overflowing text gives NULL."""
    return finite(plain_decimal_text(c).try_cast("double"))


def safe_int(c) -> Column:
    """Parse a plain decimal rounded half away from zero to an int.

    The text is cast to an exact decimal first, so '2.5' is 3 and '-2.5' is -3,
    and values outside the int range give NULL.  A zero written with a huge
    exponent ('0e400') overflows the decimal but is still 0.
    """
    t = plain_decimal_text(c)
    exact = t.try_cast("decimal(38,0)").try_cast("int")
    return F.coalesce(exact, F.when(t.try_cast("double") == F.lit(0.0), F.lit(0)))


def safe_whole(c) -> Column:
    """Like ``safe_int``, but as a double, so that numbers beyond the int range keep their size."""
    return F.coalesce(safe_int(c).cast("double"), F.round(safe_double(c)))


def parse_price(c, strip: str = PRICE_STRIP) -> Column:
    """Strip letters, spaces and commas, then parse a plain decimal.

    Lossy by design ('250K' gives 250, '2.5E5' gives 2.55), as the cleaning code
    defines it.  ``strip`` selects the documented variant that also drops
    currency symbols.
    """
    cleaned = F.regexp_replace(_col(c), strip, "")
    return finite(F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned).try_cast("double"))


def parse_price_symbols(c) -> Column:
    return parse_price(c, PRICE_STRIP_SYMBOLS)


def round_half_up(c, places: int = 2) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    Scaling first and rounding to an integer keeps the result identical to
    ``round(x, 2)`` in common SQL engines, where Spark's decimal expansion of
    the double would occasionally differ in the last place.
    """
    factor = float(10 ** places)
    return F.round(_col(c) * F.lit(factor)) / F.lit(factor)


def exact_mean_rounded(c, places: int = 2) -> Column:
    """Aggregate: the mean rounded half away from zero, summed as a decimal.

    A decimal sum does not depend on partition order, so reruns agree to the
    last digit.
    """
    total = F.sum(_col(c).cast("decimal(38,6)")).cast("decimal(38,10)")
    mean = total / F.count(_col(c)).cast("decimal(38,0)")
    return F.round(mean, places).cast("double")
