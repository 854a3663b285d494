"""The whole chain on new loads only: bronze, cleaned layer, star schema and checks.

The first run takes medians and modes and stores them; later runs fill missing values from
these.  For every listing the position of its newest delivery is kept, valid or not, so an old row
that arrives late changes nothing.  A run writes only the listings that changed, and notes their ids so
that their older rows no longer count; every so many runs the tables are written anew without those rows.
The location and time dimensions come from totals, to which a run adds its new rows and from which it takes
those they replace.

A run shows its result all at once (see ``domus.sources.versions``).  Loads that are already
stored are left out, so running again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from domus.operators import quality, star
from domus.operators.dedup import newer_than
from domus.operators.stats import join_null_safe
from domus.plans import silver
from domus.plans.gold import DECLARED_CHECKS
from domus.schema import DEFAULT_AS_OF, DEFAULT_RUN_TS, FEED_COLUMNS
from domus.session import stage, work_dir
from domus.sources.tables import read_table
from domus.sources.versions import Versions

#: After so many runs the tables that hold a row per listing are merged into one part.
MERGED_RUNS = 16
#: The column with the listing id in each of these tables.
PER_LISTING = {"deliveries": "listing_id", "stg_listings": "listing_id", "fact_listings": "listing_key", "dim_property": "property_key"}
#: Tables that note whose older rows no longer count.
CHANGED_LISTINGS, WITHDRAWN_LOADS = "changed_listings", "withdrawn_loads"
#: The loads that bronze holds, one part number each.
STORED_LOADS = "stored_loads"
#: Columns of the cleaned layer that the star schema is made from.
STAR_INPUT = ("listing_id string, property_type string, country string, city string, neighborhood string, surface_m2 int, "
           "num_rooms int, num_bathrooms int, floor int, year_built int, price double, listing_date date, condition string, "
           "heating_type string, parking string, energy_rating string, price_per_m2 double, property_age double, "
           "days_on_market int, load_id bigint")
DELIVERY = ["ingestion_timestamp", "source_file", "source_line", "load_id"]


def _stored_statistics(versions: Versions, rows: DataFrame) -> tuple[DataFrame, dict, dict]:
    """City modes, table-wide modes and medians: those of the first run, which takes them from ``rows``."""
    if not versions.numbers("table_statistics"):
        by_city, modes, medians = silver.imputation_statistics(rows)
        versions.replace("city_modes", by_city)
        fields = [f"{name} string" for name in modes] + [f"{name} double" for name in medians]
        versions.replace("table_statistics", versions.spark.createDataFrame(
            [(*modes.values(), *medians.values())], ", ".join(fields)).coalesce(1))
    path = lambda table: versions.parts[table, 0]
    known = versions.spark.read.parquet(path("table_statistics")).first().asDict()
    return (versions.spark.read.parquet(path("city_modes")), {k: v for k, v in known.items() if k.startswith("mode_")},
            {k: v for k, v in known.items() if k.startswith("median_")})


def _updated(versions: Versions, table: str, keys: list[str], added: DataFrame, removed: DataFrame) -> DataFrame:
    """Stored totals per ``keys`` with those of ``added`` added and those of ``removed`` taken off."""
    sums = [c for c in added.columns if c not in keys]
    less = removed.select(*keys, *[(-F.col(c)).cast(added.schema[c].dataType).alias(c) for c in sums])
    every = versions.read(table, added.schema).unionByName(added).unionByName(less)
    return every.groupBy(*keys).agg(*[F.sum(c).cast(added.schema[c].dataType).alias(c) for c in sums]).where("listings > 0")


def _next_part(versions: Versions) -> int:
    return 1 + max(versions.numbers("stg_listings"), default=-1)


def _listings(versions: Versions, table: str, schema: StructType) -> DataFrame:
    return versions.current(table, schema, PER_LISTING[table], CHANGED_LISTINGS)


def _by_day(fact: DataFrame) -> DataFrame:
    """The fact's rows dealt out to files by date, so that filters on it skip most files."""
    return fact.repartitionByRange("time_key").sortWithinPartitions("time_key")


def _merge_parts(versions: Versions, shapes: dict[str, StructType]) -> None:
    """Write the tables with a row per listing anew, without the rows that no longer count."""
    newest = _next_part(versions) - 1
    for table, shape in shapes.items():
        rows = _listings(versions, table, shape)
        versions.merge(table, _by_day(rows) if table == "fact_listings" else rows, newest)
    versions.parts = {at: path for at, path in versions.parts.items() if at[0] != CHANGED_LISTINGS}


def _replace_listings(versions: Versions, touched: DataFrame, rows: DataFrame, statistics,
                      as_of: dt.date, run_ts: dt.datetime) -> None:
    """Give the listings ``touched`` (listing_id) the deliveries ``rows``, or none, in every table; then check them."""
    where_kept = rows.select("listing_id", *DELIVERY)
    cleaned = silver.finalize(silver.impute_rows(rows, as_of, statistics), as_of, run_ts, carry=["load_id"])
    if len(versions.numbers(CHANGED_LISTINGS)) >= MERGED_RUNS:
        shapes = _star_shapes(versions, run_ts)
        _merge_parts(versions, {"deliveries": where_kept.schema, "stg_listings": cleaned.schema}
                     | {table: shapes[table] for table in ("fact_listings", "dim_property")})
    part = _next_part(versions)
    gone = join_null_safe(_listings(versions, "stg_listings", cleaned.schema), touched, ["listing_id"], "left_semi")
    if part:
        gone = stage(gone)
        versions.void(CHANGED_LISTINGS, touched, part)
    versions.add("deliveries", where_kept, part)
    versions.add("stg_listings", cleaned, part)
    cleaned = versions.read("stg_listings", cleaned.schema, [part])

    per_day = lambda table: table.groupBy("listing_date").agg(F.count(F.lit(1)).alias("listings"))
    totals = stage(_updated(versions, "location_totals", star.LOCATION, star.location_totals(cleaned), star.location_totals(gone)))
    days = stage(_updated(versions, "day_totals", ["listing_date"], per_day(cleaned), per_day(gone)))
    versions.add("fact_listings", _by_day(star.fact_listings(cleaned, run_ts, carry=["load_id"])), part)
    versions.add("dim_property", star.dim_property(cleaned, run_ts), part)
    versions.replace("location_totals", totals)
    versions.replace("day_totals", days)
    versions.replace("dim_location", star.dim_location_of_totals(totals, run_ts))
    versions.replace("dim_time", star.dim_time(days, run_ts))
    tables = star_tables(versions, run_ts) | {"listing_feed": _bronze(versions, StructType.fromDDL("listing_id string, load_id bigint"))}
    versions.replace("quality_report", quality.run_checks(DECLARED_CHECKS, tables))


def _bronze(versions: Versions, schema: StructType) -> DataFrame:
    return versions.current("bronze", schema, "load_id", WITHDRAWN_LOADS)


def _star_shapes(versions: Versions, run_ts: dt.datetime) -> dict[str, StructType]:
    none = versions.spark.createDataFrame([], STAR_INPUT)
    shapes = {name: table.schema for name, table in star.build_star(none, run_ts).items()}
    return shapes | {"fact_listings": star.fact_listings(none, run_ts, carry=["load_id"]).schema}


def star_tables(versions: Versions, run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """The stored star schema; its fact also has the load of each listing's delivery."""
    return {name: _listings(versions, name, shape) if name in PER_LISTING else versions.read(name, shape)
            for name, shape in _star_shapes(versions, run_ts).items()}


def empty_feed(spark: SparkSession) -> DataFrame:
    """A table without rows that has the columns of bronze."""
    types = {"ingestion_timestamp": "timestamp_ntz", "load_id": "bigint", "source_line": "bigint"}
    return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'string')}" for c in FEED_COLUMNS))


def run_new_loads(spark: SparkSession, root: str, feed: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> Versions:
    """Take the loads of ``feed`` that are not stored yet into every table below ``root``."""
    versions = Versions.open(spark, root)
    stored = versions.numbers(STORED_LOADS)
    fresh = feed.select(*FEED_COLUMNS).where(~F.col("load_id").isin(stored)) if stored else feed.select(*FEED_COLUMNS)
    loads = sorted(r[0] for r in fresh.select("load_id").distinct().collect())
    if not loads:
        return versions
    part = _next_part(versions)
    versions.add("bronze", fresh, part)
    versions.parts |= {(STORED_LOADS, load): versions.parts["bronze", part] for load in loads}

    rows = stage(silver.deduplicated_rows(versions.read("bronze", fresh.schema, [part]), carry=["load_id"]))
    statistics = _stored_statistics(versions, rows)
    if versions.numbers("deliveries"):
        known = _listings(versions, "deliveries", rows.select("listing_id", *DELIVERY).schema)
        # Only the listings that came again, which are few beside all that are stored.
        known = join_null_safe(known, rows.select("listing_id"), ["listing_id"], "left_semi").select(
            "listing_id", F.struct(*DELIVERY).alias("known"))
        rows = stage(join_null_safe(rows, known, ["listing_id"], "left").where(newer_than("known")).drop("known"))
    _replace_listings(versions, rows.select("listing_id"), rows, statistics, as_of, run_ts)
    versions.publish()
    return versions


def withdraw(spark: SparkSession, root: str, load_id: int, as_of: dt.date = DEFAULT_AS_OF,
             run_ts: dt.datetime = DEFAULT_RUN_TS) -> Versions:
    """Take a load back: its listings return to their newest other delivery, or vanish.

    Only these listings are cleaned again, with the stored statistics.
    """
    versions = Versions.open(spark, root)
    if versions.parts.pop((STORED_LOADS, load_id), None) is None:
        return versions
    shape = empty_feed(spark)
    versions.void(WITHDRAWN_LOADS, spark.createDataFrame([(load_id,)], "load_id bigint").coalesce(1), _next_part(versions))
    deliveries = _listings(versions, "deliveries", shape.select("listing_id", *DELIVERY).schema)
    touched = stage(deliveries.where(F.col("load_id") == load_id).select("listing_id"))
    left = join_null_safe(_bronze(versions, shape.schema), touched, ["listing_id"], "left_semi")
    rows = stage(silver.deduplicated_rows(left, carry=["load_id"]))
    _replace_listings(versions, touched, rows, _stored_statistics(versions, rows), as_of, run_ts)
    versions.publish()
    return versions


def listings_with_dimensions(versions: Versions) -> DataFrame:
    """Every fact row beside its location and property."""
    tables = star_tables(versions)
    location = tables["dim_location"].select("location_key", *star.LOCATION, "listing_count_neighborhood")
    described = tables["dim_property"].select(F.col("property_key"), "property_type", "condition", "heating_type", "energy_rating")
    joined = join_null_safe(tables["fact_listings"].join(location, "location_key"), described, ["property_key"])
    return joined.select("listing_key", *star.LOCATION, "property_type", "condition", "heating_type", "energy_rating",
                         "time_key", "price", "price_per_m2", "surface_m2", "days_on_market", "price_segment", "load_id",
                         "listing_count_neighborhood")


def _three_runs(spark: SparkSession, data_dir: str, root: str) -> tuple[Versions, list[int]]:
    """One run over all loads but the newest two, then one for each of these."""
    feed = read_table(spark, data_dir, "listing_feed")
    loads = sorted(r[0] for r in feed.select("load_id").distinct().collect())
    versions = run_new_loads(spark, root, feed.where(~F.col("load_id").isin(loads[-2:])))
    for load in loads[-2:]:
        versions = run_new_loads(spark, root, feed.where(F.col("load_id") == load))
    return versions, loads


def incremental_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star schema after three runs, of which the last two take one new load each."""
    versions, _ = _three_runs(spark, data_dir, work_dir(spark, "incremental"))
    return listings_with_dimensions(versions).drop("listing_count_neighborhood")


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star schema after these runs once the second newest load has been taken back."""
    root = work_dir(spark, "withdrawal")
    _, loads = _three_runs(spark, data_dir, root)
    return listings_with_dimensions(withdraw(spark, root, min(loads[-2:])))
