"""Column lists and fixed rules of the listings data model."""

from __future__ import annotations

import datetime as dt

# The 16 listing fields of a raw record, in file order.
LISTING_FIELDS = [
    "listing_id", "property_type", "country", "city", "neighborhood",
    "surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built",
    "price", "listing_date", "condition", "heating_type", "parking", "energy_rating",
]

# The 15 descriptive fields (every listing field but the id).
CONTENT_FIELDS = LISTING_FIELDS[1:]

# Data columns of a bronze feed row: the listing fields plus the free-text description.
DATA_FIELDS = LISTING_FIELDS + ["description"]

# Load bookkeeping columns of the bronze feed.
LOAD_FIELDS = ["ingestion_timestamp", "load_id", "source_file", "source_line"]

# All 21 columns of the bronze feed table, in stored order.
FEED_COLUMNS = DATA_FIELDS + LOAD_FIELDS

# Columns parsed into numbers.
INT_FIELDS = ["num_rooms", "num_bathrooms", "floor", "year_built"]

# Categorical fields filled from modes, with the marker used when no mode exists.
MODE_FILL_MARKERS = {
    "property_type": "unknown",
    "country": "UNKNOWN",
    "city": "UNKNOWN",
    "neighborhood": "UNKNOWN",
    "condition": "unknown",
    "heating_type": "unknown",
    "energy_rating": "UNKNOWN",
}

# Inclusive valid ranges of the cleaned layer; the year's upper bound is the run year.
VALID_RANGES = {
    "surface_m2": (20, 1000),
    "num_rooms": (1, 10),
    "num_bathrooms": (1, 5),
    "floor": (0, 30),
    "year_built": (1850, None),
}

# Price segment lower bounds: below 100000 BUDGET, below 300000 MID, below 600000 PREMIUM, else LUXURY.
PRICE_SEGMENTS = [(100000, "BUDGET"), (300000, "MID"), (600000, "PREMIUM")]
TOP_SEGMENT = "LUXURY"

# Defaults used when a numeric column has no median at all.
NUMERIC_LAST_RESORT = {"floor": 0, "year_built": 2000, "price": 100000}

# Pinned clock of the reproducible runs.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
