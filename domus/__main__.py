"""Command line: run the listings job from CSV files to the checked star schema.

    python -m domus --input /data/incoming --output /data/lake [--as-of 2026-07-01]
        [--run-ts 2026-07-01T00:00:00] [--layers bronze,silver,gold,checks] [--stop-on-error]
        [--master local[8]]

Prints the stored row count of every table and the failures of every check.
"""

from __future__ import annotations

import argparse
import datetime as dt

from domus.plans.medallion import LAYERS, run_medallion
from domus.schema import DEFAULT_AS_OF, DEFAULT_RUN_TS
from domus.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="domus", description=__doc__.splitlines()[0])
    parser.add_argument("--input", help="folder with the incoming CSV files (needed for the bronze layer)")
    parser.add_argument("--output", required=True, help="root folder of the stored layers")
    parser.add_argument("--as-of", default=DEFAULT_AS_OF.isoformat(), help="run date, YYYY-MM-DD")
    parser.add_argument("--run-ts", default=DEFAULT_RUN_TS.strftime("%Y-%m-%dT%H:%M:%S"),
                        help="run time stamp in UTC, YYYY-MM-DDTHH:MM:SS")
    parser.add_argument("--layers", default=",".join(LAYERS), help="comma-separated layers to rebuild")
    parser.add_argument("--stop-on-error", action="store_true", help="stop when an error-severity check fails")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    layers = tuple(x.strip() for x in args.layers.split(",") if x.strip())
    if "bronze" in layers and not args.input:
        parser.error("--input is needed to rebuild the bronze layer")
    as_of = dt.date.fromisoformat(args.as_of)
    run_ts = dt.datetime.fromisoformat(args.run_ts).replace(tzinfo=dt.timezone.utc)
    spark = build_session(master=args.master)
    summary = run_medallion(spark, args.input, args.output, as_of, run_ts, layers=layers,
                            stop_on_error=args.stop_on_error)
    summary.show(100, truncate=False)


if __name__ == "__main__":
    main()
