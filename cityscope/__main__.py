"""Command line: run one job and save its result as a new numbered run.

    python -m cityscope crime_hotspots --data /data/city --out /data/reports \\
        --start-year 2015 --end-year 2019 --crime-type Assault --n 10

The result is written under ``<out>/<job>/run=<k>`` (Parquet). Without
``--out`` the first rows are printed instead. Ingest jobs take ``--target``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cityscope import jobs
from cityscope.session import build_session
from cityscope.sinks import save_run

_HELPERS = {
    "read_input", "read_incidents", "read_population", "read_coordinates", "read_deliveries", "ingest_database", "ingest_table", "read_stored",
}


def available_jobs() -> dict:
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in _HELPERS:
            continue
        found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    catalogue = available_jobs()
    parser = argparse.ArgumentParser(prog="cityscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalogue))
    parser.add_argument(
        "--data", required=True,
        help="folder holding the input tables (the database file for ingest_database_file)",
    )
    parser.add_argument("--out", help="folder for numbered result runs")
    parser.add_argument("--target", help="output folder of an ingest job")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--start-year", type=int)
    parser.add_argument("--end-year", type=int)
    parser.add_argument("--crime-type")
    parser.add_argument("--n", type=int)
    args = parser.parse_args(argv)

    fn = catalogue[args.job]
    accepted = inspect.signature(fn).parameters
    given = {
        "start_year": args.start_year,
        "end_year": args.end_year,
        "crime_type": args.crime_type,
        "n": args.n,
        "target": args.target,
    }
    kwargs = {k: v for k, v in given.items() if v is not None and k in accepted}
    if "save" in accepted:
        kwargs["save"] = False
    ignored = sorted(k for k, v in given.items() if v is not None and k not in accepted)
    if ignored:
        parser.error(f"{args.job} does not take: {', '.join(ignored)}")

    spark = build_session(master=args.master)
    result = fn(spark, args.data, **kwargs)
    if args.out:
        print(save_run(result, args.out, args.job))
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
