"""Run one job from the command line.

    python -m voltaic JOB DATA_DIR [--show N] [--out PATH] [--master URL] [--conf KEY=VALUE ...]

JOB is any function of ``voltaic.plans.jobs`` taking ``(spark, data_dir)``,
for example ``load_readings``, ``run_scenarios``, ``national_trend`` or
``summary_json_export``. The result is shown (``--show`` rows) or written as
Parquet to ``--out``; the JSON export writes its text there. For
``load_readings_from_csv``, DATA_DIR is the CSV file or folder and
``--code-map`` the Parquet table of codes. A rejected strict load exits with 1.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from voltaic.plans import jobs
from voltaic.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"] or name in ("load_readings_from_csv", "summary_json_export"):
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m voltaic", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="write the full result as Parquet here")
    parser.add_argument("--code-map", help="codes for load_readings_from_csv")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"voltaic-{args.job}", args.master, conf)
    if args.job == "load_readings_from_csv":
        if not args.code_map:
            parser.error("load_readings_from_csv needs --code-map")
        result = jobs.load_readings_from_csv(spark, args.data_dir, spark.read.parquet(args.code_map))
    elif args.job == "summary_json_export":
        result = jobs.summary_json_export(spark, args.data_dir, args.out)
    else:
        result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out and args.job != "summary_json_export":
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if args.job == "load_readings_strict" and result.where("failing_lines > 0").take(1):
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
