"""The command line runs the whole job, then rebuilds gold alone from the stored layers.

The CSV row is made up for the test.
"""

from __future__ import annotations

from domus.__main__ import main
from domus.sources.tables import snapshot_ids

CSV = ("listing_id,property_type,country,city,neighborhood,surface_m2,num_rooms,num_bathrooms,floor,"
       "year_built,price,listing_date,condition,heating_type,parking,energy_rating\n"
       "L1,apt,France,Paris,Marais,50,2,1,3,1990,250000,2026-06-01,good,gas,yes,B\n")


def test_cli_runs_and_rebuilds_gold(spark, tmp_path, capsys):
    incoming = tmp_path / "in"
    incoming.mkdir()
    (incoming / "a.csv").write_text(CSV, encoding="utf-8")
    lake = str(tmp_path / "lake")
    main(["--input", str(incoming), "--output", lake])
    main(["--output", lake, "--layers", "gold,checks"])
    out = capsys.readouterr().out
    assert "stg_listings" in out and "fact_listings.time_key.relationships" in out
    assert len(snapshot_ids(spark, lake, "stg_listings")) == 1
    assert len(snapshot_ids(spark, lake, "dim_time")) == 2
