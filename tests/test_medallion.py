"""The whole run: layers stored, a layer rebuilt alone, and the gate stopping before the next layer.

The CSV rows are made up for the test.
"""

from __future__ import annotations

import pytest

from domus.operators.quality import QualityGateError
from domus.plans.medallion import run_medallion, run_report
from domus.sources.tables import snapshot_ids

HEADER = ("listing_id,property_type,country,city,neighborhood,surface_m2,num_rooms,num_bathrooms,floor,"
          "year_built,price,listing_date,condition,heating_type,parking,energy_rating")
ROWS = ["L1,apt,France,Paris,Marais,50,2,1,3,1990,250000,2026-06-01,good,gas,yes,B",
        "L2,house,France,Lyon,Centre,80,3,1,1,1980,300000,2026-05-01,new,gas,no,C",
        "L3,house,Spain,Madrid,Sol,90,3,2,2,1975,200000,2026-04-01,fair,oil,no,D"]


def _incoming(tmp_path, rows):
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "listings.csv").write_text("\n".join([HEADER, *rows]), encoding="utf-8")
    return str(folder)


def test_run_and_rebuild_one_layer(spark, tmp_path):
    folder, lake = _incoming(tmp_path, ROWS), str(tmp_path / "lake")
    first = {(r.layer, r.name): r.value for r in run_medallion(spark, folder, lake).collect()}
    assert first[("bronze", "bronze_listings")] == 3 and first[("silver", "stg_listings")] == 3
    assert first[("gold", "dim_location")] == 3 and first[("gold", "dim_time")] == 3
    assert all(v == 0 for (layer, _), v in first.items() if layer == "checks")
    report = {(r.kind, r.name): r.value for r in run_report(run_medallion(spark, None, lake, layers=("checks",))).collect()}
    assert len(report) == 23 and report[("rows", "bronze")] == report[("rows", "fact_listings")] == 3
    assert report[("failures", "bronze.listing_id.unique")] == 0
    again = {(r.layer, r.name): r.value for r in run_medallion(spark, None, lake, layers=("gold",)).collect()}
    assert again[("gold", "fact_listings")] == 3
    assert len(snapshot_ids(spark, lake, "fact_listings")) == 2
    assert len(snapshot_ids(spark, lake, "stg_listings")) == 1


def test_gate_stops_before_the_cleaned_layer(spark, tmp_path):
    folder, lake = _incoming(tmp_path, ROWS + [",house,Spain,Madrid,Sol,90,3,2,2,1975,1,2026-04-01,x,y,no,D"]), \
        str(tmp_path / "lake")
    with pytest.raises(QualityGateError):
        run_medallion(spark, folder, lake, stop_on_error=True)
    assert len(snapshot_ids(spark, lake, "bronze_listings")) == 1
    assert snapshot_ids(spark, lake, "stg_listings") == []


def test_readers_skip_an_unfinished_snapshot(spark, tmp_path):
    from domus.sources.tables import read_snapshot, write_snapshot
    root = str(tmp_path / "lake")
    write_snapshot(spark.range(3), root, "t", "20260101000000000000-a")
    # an interrupted write: data files but no _SUCCESS marker (made up for the test)
    partial = tmp_path / "lake" / "t" / "run_id=20260102000000000000-b"
    spark.range(100, 105).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(str(partial))
    assert not (partial / "_SUCCESS").exists()
    assert sorted(r.id for r in read_snapshot(spark, root, "t").collect()) == [0, 1, 2]
