"""Missing-value imputation of deduplicated, parsed listings.

Categorical fields fall back from the row's own value to the mode of its city,
then to the mode of the whole table, then to a fixed marker.  Numeric fields
fall back to the exact global median, then to a fixed default.  Statistics are
taken over all deduplicated rows, outliers included, before any range filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.operators.stats import (global_medians, join_null_safe, most_frequent_by_group,
                                   most_frequent_global)
from domus.schema import MODE_FILL_MARKERS, NUMERIC_LAST_RESORT

# Fields filled from the city mode, and the fields with a table-wide mode.
CITY_MODE_FIELDS = ["property_type", "country", "neighborhood", "condition", "heating_type",
                    "energy_rating"]
GLOBAL_MODE_FIELDS = ["property_type", "country", "city", "condition", "heating_type",
                      "energy_rating"]

# Parsed numeric columns and the names of their medians.
MEDIAN_NAMES = {
    "surface_m2": "median_surface",
    "num_rooms": "median_rooms",
    "num_bathrooms": "median_bathrooms",
    "floor": "median_floor",
    "year_built": "median_year",
    "price": "median_price",
}


def city_modes(rows: DataFrame, city: str = "city") -> DataFrame:
    """Per standardised city (NULL a group of its own): row count and field modes."""
    return most_frequent_by_group(rows, [city], CITY_MODE_FIELDS)


def global_modes(rows: DataFrame) -> DataFrame:
    """One row with the table-wide mode of each categorical field."""
    return most_frequent_global(rows, GLOBAL_MODE_FIELDS)


def numeric_medians(rows: DataFrame, exact: bool = True) -> DataFrame:
    """One row with the median of each parsed numeric column."""
    return global_medians(rows, MEDIAN_NAMES, exact=exact)


def _one_row(df: DataFrame) -> dict:
    row = df.first()
    return {} if row is None else row.asDict()


#: Where a value can come from, in the order in which the sources are tried.
ORIGINS = ["own", "city_mode", "global_mode", "median", "default"]


def _fill(rows: DataFrame, chains: dict[str, dict[str, Column]], origins: bool) -> DataFrame:
    """Give each column the first value of its chain that is not NULL, and on request its origin."""
    filled = {c: F.coalesce(*chain.values()) for c, chain in chains.items()}
    if origins:
        filled |= {f"{c}_origin": F.coalesce(*[F.when(v.isNotNull(), F.lit(name)) for name, v in chain.items()])
                   for c, chain in chains.items()}
    return rows.withColumns(filled)


def impute_categoricals(rows: DataFrame, modes_by_city: DataFrame | None = None,
                        table_modes: dict | None = None, origins: bool = False) -> DataFrame:
    """Fill the categorical fields: own value, city mode, table mode, marker.

    The city used for grouping is the row's city before filling; city itself
    skips the city level and neighborhood skips the table level.  ``origins`` adds
    ``<column>_origin``, the one of ``ORIGINS`` that supplied the value.
    """
    modes_by_city = city_modes(rows) if modes_by_city is None else modes_by_city
    table_modes = _one_row(global_modes(rows)) if table_modes is None else table_modes
    per_city = modes_by_city.select("city", *[F.col(f"mode_{c}").alias(f"__city_{c}")
                                              for c in CITY_MODE_FIELDS])
    joined = join_null_safe(rows, per_city, ["city"], "left")
    chains = {}
    for c, marker in MODE_FILL_MARKERS.items():
        chains[c] = {"own": F.col(c)}
        if c in CITY_MODE_FIELDS:
            chains[c]["city_mode"] = F.col(f"__city_{c}")
        if c in GLOBAL_MODE_FIELDS:
            chains[c]["global_mode"] = F.lit(table_modes.get(f"mode_{c}")).cast("string")
        chains[c]["default"] = F.lit(marker)
    return _fill(joined, chains, origins).drop(*[f"__city_{c}" for c in CITY_MODE_FIELDS])


def impute_numerics(rows: DataFrame, as_of: dt.date, medians: dict | None = None,
                    origins: bool = False) -> DataFrame:
    """Fill parsed measures with the global median, then a fixed default; parking and date get constants.

    Out-of-range values are kept; the range filter comes later.  ``origins`` works as in
    ``impute_categoricals``.
    """
    medians = _one_row(numeric_medians(rows)) if medians is None else medians
    chains = {}
    for c, name in MEDIAN_NAMES.items():
        chains[c] = {"own": F.col(c).cast("double"), "median": F.lit(medians.get(name)).cast("double")}
        if c in NUMERIC_LAST_RESORT:
            chains[c]["default"] = F.lit(float(NUMERIC_LAST_RESORT[c]))
    chains["parking"] = {"own": F.col("parking"), "default": F.lit("NO")}
    chains["listing_date"] = {"own": F.col("listing_date"), "default": F.lit(as_of)}
    return _fill(rows, chains, origins)
