"""The cleaned (silver) listings layer, built from bronze rows.

Steps, in an order that is part of the result:

1. keep the newest row of each listing id;
2. standardise text and parse numbers, price and date;
3. take medians and modes over all deduplicated rows, outliers included;
4. fill missing values: own value, city mode, table mode or median, default;
5. drop rows outside the valid ranges, judged on the values before the final
   integer cast (a surface of 72.5 passes and divides the price as 72.5);
6. cast, derive calendar parts and metrics, stamp the run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.functions.metrics import days_on_market, price_per_m2, property_age
from domus.functions.numbers import parse_price_symbols
from domus.operators.dedup import dedup_keep_first, dedup_latest
from domus.operators.filters import flag_outliers, valid_row
from domus.operators.impute import (city_modes, global_modes, impute_categoricals,
                                    impute_numerics, numeric_medians)
from domus.operators.standardize import clean_rows, parse_values, standardize_text
from domus.schema import DEFAULT_AS_OF, DEFAULT_RUN_TS
from domus.session import stage

SILVER_COLUMNS = [
    "listing_id", "property_type", "country", "city", "neighborhood", "surface_m2", "num_rooms",
    "num_bathrooms", "floor", "year_built", "price", "listing_date", "condition", "heating_type",
    "parking", "energy_rating", "listing_year", "listing_month", "listing_quarter", "price_per_m2",
    "property_age", "days_on_market", "ingestion_timestamp", "processed_at",
]

_TYPED_COLUMNS = ["listing_id", "property_type", "country", "city", "neighborhood", "surface_m2",
                  "num_rooms", "num_bathrooms", "floor", "year_built", "price", "listing_date",
                  "condition", "heating_type", "parking", "energy_rating", "ingestion_timestamp"]


def deduplicated_rows(bronze: DataFrame, keep: str = "newest", price_parser=None, carry: Sequence[str] = ()) -> DataFrame:
    """One row per listing id, standardised and parsed, not yet imputed.

    ``keep="newest"`` keeps the newest delivery (the cleaning code's rule);
    ``keep="first"`` keeps the first delivery, as the documentation describes.
    ``price_parser`` swaps the price rule (for instance ``parse_price_symbols``);
    ``carry`` names further columns of the delivery to keep.
    """
    picked = {"newest": dedup_latest, "first": dedup_keep_first}[keep]
    rows = picked(bronze.select(*_TYPED_COLUMNS, "source_file", "source_line", *carry))
    return clean_rows(rows) if price_parser is None else parse_values(standardize_text(rows), price_parser)


def imputation_statistics(rows: DataFrame, exact_medians: bool = True) -> tuple[DataFrame, dict, dict]:
    """City modes (a table), table-wide modes and medians (one small row each)."""
    modes = global_modes(rows).first().asDict()
    medians = numeric_medians(rows, exact=exact_medians).first().asDict()
    return city_modes(rows), modes, medians


def impute_rows(rows: DataFrame, as_of: dt.date, statistics=None, origins: bool = False) -> DataFrame:
    """Fill every missing value of deduplicated, parsed rows; ``origins`` also says from where."""
    by_city, modes, medians = statistics or imputation_statistics(rows)
    filled = impute_categoricals(rows, by_city, modes, origins)
    return impute_numerics(filled, as_of, medians, origins)


def finalize(filled: DataFrame, as_of: dt.date, run_ts: dt.datetime, outliers: str = "drop",
             carry: Sequence[str] = ()) -> DataFrame:
    """Range-filter on the pre-cast values, then cast and derive the silver columns.

    ``outliers="flag"`` keeps every row and adds ``outlier_reasons`` instead,
    as the documentation describes.  ``carry`` names further columns to keep.
    """
    if outliers == "drop":
        kept = filled.where(valid_row(as_of))
    elif outliers == "flag":
        kept = flag_outliers(filled, as_of, "outlier_reasons")
    else:
        raise ValueError(f"outliers must be 'drop' or 'flag', not {outliers!r}")

    def to_int(c):
        return F.round(F.col(c)).try_cast("int")

    d = F.col("listing_date")
    return kept.select(
        "listing_id", "property_type", "country", "city", "neighborhood",
        to_int("surface_m2").alias("surface_m2"), to_int("num_rooms").alias("num_rooms"),
        to_int("num_bathrooms").alias("num_bathrooms"), to_int("floor").alias("floor"),
        to_int("year_built").alias("year_built"), F.col("price").cast("double").alias("price"),
        d, "condition", "heating_type", "parking", "energy_rating",
        F.year(d).alias("listing_year"), F.month(d).alias("listing_month"),
        F.quarter(d).alias("listing_quarter"),
        price_per_m2("price", "surface_m2").alias("price_per_m2"),
        property_age("year_built", as_of).alias("property_age"),
        days_on_market(d, as_of).alias("days_on_market"),
        "ingestion_timestamp", F.lit(run_ts).cast("timestamp").alias("processed_at"),
        *(["outlier_reasons"] if outliers == "flag" else []), *carry)


def build_silver(bronze: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                 run_ts: dt.datetime = DEFAULT_RUN_TS, exact_medians: bool = True,
                 statistics=None, keep: str = "newest", strip_currency_symbols: bool = False,
                 outliers: str = "drop") -> DataFrame:
    """The cleaned listings layer from bronze rows (any table with the bronze columns).

    The defaults follow the cleaning code; ``keep``, ``strip_currency_symbols``
    and ``outliers`` select the documented variants.  The deduplicated,
    parsed rows feed four computations (two table-wide
    statistics, the city modes and the final rows), so they are staged once
    with a reliable checkpoint instead of recomputing the deduplication.
    """
    parser = parse_price_symbols if strip_currency_symbols else None
    rows = stage(deduplicated_rows(bronze, keep, parser))
    statistics = statistics or imputation_statistics(rows, exact_medians)
    return finalize(impute_rows(rows, as_of, statistics), as_of, run_ts, outliers)
