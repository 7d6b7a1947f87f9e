"""Run one job from the command line and write its result as Parquet.

    python -m tidepool access_logs.traffic_per_domain /data/tables /data/out/traffic

The job is named as ``<plans module>.<function>``; it receives the session
and the table folder.  The session must know its shared checkpoint folder
(``spark.checkpoint.dir``) for jobs that write work files.
"""

from __future__ import annotations

import argparse
import importlib

from tidepool.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. access_logs.traffic_per_domain")
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tidepool.plans.{module_name}"), func_name)
    spark = build_session(master=args.master)
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
