"""Command line: list the jobs, or run one over a data folder.

    python -m aerowx list
    python -m aerowx run JOB DATA_FOLDER [--master local[*]] [--out PATH] [--show N]
    python -m aerowx deliver DATA_FOLDER LAKE_FOLDER YEAR MONTH [--inbox FOLDER] [--master local[*]]
    python -m aerowx release DATA_FOLDER DATABASE [--master local[*]]
    python -m aerowx ingest INBOX_FOLDER LAKE_FOLDER [--master local[*]]

A run prints the result (``--show``) or saves it as Parquet (``--out``).
``deliver`` lands one month, rebuilds it in the stored marts and ends with
status 1 when a data check fails.  ``release`` builds the marts aside and puts what
passes its checks before the readers of a catalog database; it ends with status 1 when
something was held back.  ``ingest`` lands the flight archives that came
into a folder since the last run, prints what became of each file and ends with
status 1 when an archive could not be used.
"""

from __future__ import annotations

import argparse
import inspect

from aerowx.plans import analysis_jobs, delivery_jobs, landing_jobs, models, payload_jobs, quality_jobs, release_jobs, reports

_MODULES = (models, reports, payload_jobs, landing_jobs, quality_jobs, analysis_jobs, delivery_jobs, release_jobs)


def jobs() -> dict:
    """Every public job of the plans modules that takes (spark, root)."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "root"]:
                continue
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'")
            if returns_frame and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def describe(name: str, fn) -> str:
    """First docstring line of a job, or of the operator it wraps."""
    from aerowx.operators import asof, disruption, graph, learn, nearest, quality, sequences
    from aerowx.operators import reports as report_ops
    from aerowx.sources import payloads

    for candidate in (fn, *[getattr(m, name, None) for m in
                            (report_ops, payloads, quality, sequences, graph, asof, learn, disruption, nearest)]):
        doc = (candidate and candidate.__doc__ or "").strip()
        if doc:
            return doc.splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerowx")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data")
    run.add_argument("--master", default=None)
    run.add_argument("--out", default=None)
    run.add_argument("--show", type=int, default=20)
    deliver = sub.add_parser("deliver")
    deliver.add_argument("data")
    deliver.add_argument("lake")
    deliver.add_argument("year", type=int)
    deliver.add_argument("month", type=int)
    deliver.add_argument("--master", default=None)
    deliver.add_argument("--inbox", default=None)
    release = sub.add_parser("release")
    release.add_argument("data")
    release.add_argument("database")
    release.add_argument("--master", default=None)
    ingest = sub.add_parser("ingest")
    ingest.add_argument("inbox")
    ingest.add_argument("lake")
    ingest.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(f"{name:36s} {describe(name, available[name])}")
        return

    from aerowx.session import build_session

    spark = build_session(master=args.master)
    if args.command == "deliver":
        done = delivery_jobs.deliver_month(spark, args.data, args.lake, args.year, args.month, args.inbox)
        done.report.show(truncate=False)
        raise SystemExit(int(done.failed))
    if args.command == "release":
        released = release_jobs.release_marts(spark, args.data, args.database)
        released.report.orderBy("table_name", "year", "month").show(1000, truncate=False)
        if released.missing_scores:
            print(f"warning: {released.missing_scores} rows without a delay risk score")
        raise SystemExit(int(released.failed))
    if args.command == "ingest":
        accounts = landing_jobs.load_inbox(spark, args.inbox, args.lake)
        accounts.orderBy("path").show(1000, truncate=False)
        raise SystemExit(int(accounts.filter(~accounts["outcome"].isin("landed", "ignored")).count() > 0))
    result = available[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
