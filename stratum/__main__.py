"""Command line: run one job, or the whole refresh.

    python -m stratum job city_pass_rate --data <input folder> [--out <path>] [--show 20]
    python -m stratum refresh --data <input folder> --landing <landing folder> [--namespace <lake>]

A scheduler runs ``refresh`` as often as needed, one at a time.  It works on one lasting
lake, finishes a run that was broken off, and prints the rows of every table it wrote.

``spark.checkpoint.dir`` must name shared storage (``--checkpoint-dir`` sets
it for this session when the cluster does not).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stratum.plans import jobs
from stratum.session import build_session


def available_jobs() -> dict:
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if f.__module__ == jobs.__name__ and not n.startswith("_")
            and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]
            and all(p.name == "lake" and p.default is None
                    for p in list(inspect.signature(f).parameters.values())[2:])}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stratum")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="a Spark setting; may be repeated")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job")
    job.add_argument("name", choices=sorted(available_jobs()))
    job.add_argument("--data", required=True)
    job.add_argument("--out", help="write the result as Parquet here")
    job.add_argument("--show", type=int, default=20)
    job.add_argument("--lake", help="publish into this stable lake namespace (reruns replace)")
    ref = sub.add_parser("refresh", help="raw load, stream drain, clean and analytical layers")
    ref.add_argument("--data", required=True)
    ref.add_argument("--landing", required=True)
    ref.add_argument("--namespace", default="literacy")
    args = parser.parse_args(argv)

    conf = dict(setting.split("=", 1) for setting in args.conf)
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    spark = build_session("stratum", master=args.master, conf=conf)
    if args.command == "job":
        fn = available_jobs()[args.name]
        if args.lake and "lake" in inspect.signature(fn).parameters:
            from stratum.sources.lake import Lake
            df = fn(spark, args.data, lake=Lake.from_session(spark, args.lake))
        else:
            df = fn(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        from stratum.plans.refresh import run_log, scheduled_run
        from stratum.session import work_root
        from stratum.sources.lake import Lake
        lake = Lake.from_session(spark, args.namespace)
        run = scheduled_run(spark, args.data, args.landing, lake,
                            f"{work_root(spark)}/streams/{args.namespace}/events")
        run_log(spark, lake).where(f"run = {run}").orderBy("finished_at", "table_name").show(
            100, truncate=False)
    return 0


def _run() -> int:
    """The command in a process of its own, which gives its cluster back before it ends."""
    try:
        return main()
    finally:
        session = SparkSession.getActiveSession()
        if session is not None:
            session.stop()


if __name__ == "__main__":
    sys.exit(_run())
