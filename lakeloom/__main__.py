"""Command line: run a medallion refresh or one job over a folder of feeds.

    python -m lakeloom refresh --lake PATH --landing PATH --feeds FOLDER [--layout files|lines] [--every SECONDS]
    python -m lakeloom job NAME --feeds FOLDER [--out PATH] [--show N]

``job`` runs any ``(spark, folder)`` job in ``lakeloom.plans`` by name, for
example ``category_revenue`` or ``data_quality_report``, and either shows the
first rows or writes the result as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from lakeloom.session import get_session

JOB_MODULES = ("retail", "landing", "exports", "samples", "learning", "generators", "tour")


def find_job(name: str):
    """The ``(spark, folder)`` job called ``name`` in the plans modules."""
    import importlib

    for module in JOB_MODULES:
        mod = importlib.import_module(f"lakeloom.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeloom")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="carry landed files through bronze, silver and gold")
    refresh.add_argument("--lake", required=True, help="root folder of the bronze/silver/gold tables")
    refresh.add_argument("--landing", required=True, help="landing root folder")
    refresh.add_argument("--feeds", required=True, help="folder holding product_raw, customer_raw, store_raw")
    refresh.add_argument("--layout", default="files", choices=["files", "lines", "rows"])
    refresh.add_argument("--every", type=float, help="refresh again after so many seconds, until interrupted")
    refresh.add_argument("--prefix", default="retail", help="namespace prefix")
    job = sub.add_parser("job", help="run one job over a folder of feeds")
    job.add_argument("name")
    job.add_argument("--feeds", required=True)
    job.add_argument("--out", help="write the result here as Parquet")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = get_session()
    if args.command == "refresh":
        from threading import Event

        from lakeloom.plans.medallion import refresh as run_refresh, refresh_until
        from lakeloom.sources.tables import Lakehouse, read_feed

        house = Lakehouse(spark, args.lake, prefix=args.prefix)

        def feeds():
            return {"products": read_feed(spark, args.feeds, "product_raw"),
                    "customers": read_feed(spark, args.feeds, "customer_raw"),
                    "stores": read_feed(spark, args.feeds, "store_raw")}

        if args.every is not None:
            refresh_until(Event(), args.every, house, args.landing, feeds, layout=args.layout)
        view = run_refresh(house, args.landing, feeds(), layout=args.layout)
        print(view)
        return 0
    result = find_job(args.name)(spark, args.feeds)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
