"""The whole listings run: CSV files -> bronze -> cleaned layer -> star schema -> checks.

All layers run in one Spark application with a pinned clock (``as_of`` and
``run_ts``).  Each layer is stored as a snapshot below ``output_root``; a layer
left out of ``layers`` is read from its newest stored snapshot, so any one
layer can be rebuilt alone.  Checks report failures; with
``stop_on_error=True`` an error-severity failure stops the run before the next
layer is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators import quality
from domus.plans.bronze import BRONZE_TABLE, load_bronze
from domus.plans.gold import DECLARED_CHECKS, STAR_TABLES, read_star, write_star
from domus.plans.silver import build_silver
from domus.schema import DEFAULT_AS_OF, DEFAULT_RUN_TS
from domus.sources import csv_lines
from domus.sources.tables import new_run_id, read_snapshot, write_snapshot

SILVER_TABLE = "stg_listings"
LAYERS = ("bronze", "silver", "gold", "checks")

_BRONZE_CHECKS = [c for c in DECLARED_CHECKS if c.table == "listing_feed"]
_GOLD_CHECKS = [c for c in DECLARED_CHECKS if c.table != "listing_feed"]


def _gate(report: DataFrame, stop_on_error: bool) -> None:
    if stop_on_error:
        quality.enforce(report)


def run_medallion(spark: SparkSession, input_folder: str | None, output_root: str,
                  as_of: dt.date = DEFAULT_AS_OF, run_ts: dt.datetime = DEFAULT_RUN_TS,
                  layers=LAYERS, stop_on_error: bool = False,
                  lines: DataFrame | None = None, drop_exact_copies: bool = False,
                  silver_options: dict | None = None) -> DataFrame:
    """Run the chosen layers; returns (layer, name, value): stored row counts and check failures.

    ``lines`` may replace ``input_folder`` with a ready (file_name, line_no,
    line) table of CSV lines.  ``drop_exact_copies`` and ``silver_options``
    (keyword arguments of ``build_silver``) select the documented variants.
    """
    run_id = new_run_id()
    if "bronze" in layers:
        source = lines if lines is not None else csv_lines.read_text_lines(spark, input_folder)
        bronze, _ = load_bronze(spark, source, output_root, run_ts, drop_exact_copies)
    else:
        bronze = read_snapshot(spark, output_root, BRONZE_TABLE)
    bronze_checks = quality.run_checks(_BRONZE_CHECKS, {"listing_feed": bronze})
    _gate(bronze_checks, stop_on_error)

    if "silver" in layers:
        built = build_silver(bronze, as_of, run_ts, **(silver_options or {}))
        silver = spark.read.parquet(write_snapshot(built, output_root, SILVER_TABLE, run_id))
    else:
        silver = read_snapshot(spark, output_root, SILVER_TABLE)

    if "gold" in layers:
        star = read_star(spark, write_star(silver, output_root, run_ts, run_id=run_id))
    else:
        star = {name: read_snapshot(spark, output_root, name) for name in STAR_TABLES}

    parts = [_count("bronze", BRONZE_TABLE, bronze), _count("silver", SILVER_TABLE, silver)]
    parts += [_count("gold", name, df) for name, df in star.items()]
    if "checks" in layers:
        gold_checks = quality.run_checks(_GOLD_CHECKS, star)
        report = bronze_checks.unionByName(gold_checks)
        report = spark.read.parquet(write_snapshot(report, output_root, "quality_report", run_id))
        _gate(report, stop_on_error)
        parts.append(report.select(F.lit("checks").alias("layer"), F.col("check_name").alias("name"),
                                   F.col("failures").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_report(run: DataFrame) -> DataFrame:
    """The result of ``run_medallion`` as (kind, name, value): ``rows`` of each table, ``failures`` of each check."""
    checks = F.col("layer") == "checks"
    table = F.when(F.col("layer") == "gold", F.col("name")).otherwise(F.col("layer"))
    return run.select(F.when(checks, "failures").otherwise("rows").alias("kind"),
                      F.when(checks, F.replace("name", F.lit("listing_feed"), F.lit("bronze"))).otherwise(table).alias("name"),
                      "value")


def _count(layer: str, name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("name"), "value")
