"""Text standardisation as Column expressions (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw values that mean yes / no in the parking flag, compared after trim and lower-case.
YES_VALUES = ["yes", "true", "1"]
NO_VALUES = ["no", "false", "0"]

# Property-type abbreviations and the value they stand for.
PROPERTY_TYPE_SYNONYMS = {"apt": "apartment"}

# A word of a place name starts at the beginning or after one of these characters.
WORD_DELIMITERS = " _-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and line breaks stay."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """Trim spaces; a value that is then empty becomes NULL."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def normalize_lower(c) -> Column:
    return F.lower(blank_to_null(c))


def normalize_upper(c) -> Column:
    return F.upper(blank_to_null(c))


def title_case(c, delimiters: str = WORD_DELIMITERS) -> Column:
    """Lower-case the text, then upper-case the first character of every word.

    A word starts at the beginning or right after a delimiter, so
    ``saint-lune`` becomes ``Saint-Lune``.  Spark's ``initcap`` only knows
    spaces, hence the split after each delimiter and the rejoin.
    """
    cls = "".join("\\" + ch if ch in "-]^\\" else ch for ch in delimiters)
    pieces = F.split(F.lower(_col(c)), f"(?<=[{cls}])", -1)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capitalised, "")


def normalize_title(c) -> Column:
    return title_case(blank_to_null(c))


def map_synonyms(c, mapping: dict[str, str] = PROPERTY_TYPE_SYNONYMS) -> Column:
    """Replace whole values found in ``mapping``; other values pass through."""
    col = _col(c)
    expr = None
    for raw, value in mapping.items():
        expr = (F.when(col == F.lit(raw), F.lit(value)) if expr is None
                else expr.when(col == F.lit(raw), F.lit(value)))
    return col if expr is None else expr.otherwise(col)


def normalize_property_type(c) -> Column:
    return map_synonyms(normalize_lower(c))


def normalize_yes_no(c, yes=YES_VALUES, no=NO_VALUES) -> Column:
    """``YES`` / ``NO`` for the recognised spellings, ignoring case and padding; else NULL."""
    v = F.lower(trim_spaces(c))
    return F.when(v.isin(*yes), F.lit("YES")).when(v.isin(*no), F.lit("NO"))


def is_present(c) -> Column:
    """True when the value is non-NULL and non-empty after trimming spaces."""
    return F.coalesce(trim_spaces(c) != F.lit(""), F.lit(False))
