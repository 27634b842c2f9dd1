"""Run one job from the command line and write its result as Parquet.

    python -m tessera tessera.plans.names:top_name_per_state /data/names /out/top_names

The job is named as ``module:function``; it is called with the session and
the data folder, and its result is written to the output path (which must
not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, e.g. tessera.plans.names:top_name_per_state")
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), function_name)
    spark = SparkSession.builder.appName(f"tessera {function_name}").getOrCreate()
    job(spark, args.root).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
