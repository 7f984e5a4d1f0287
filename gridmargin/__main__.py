"""Run one job from the command line (with ``spark-submit`` or plain Python).

    python -m gridmargin plans.compliance:acer_compliance_rate /data/study --output /out/rate

The job is named as ``<module under gridmargin>:<function>``; the function
takes the session and the data folder.  With ``--output`` the result is
written there as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridmargin", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module:function, for example plans.compliance:acer_compliance_rate")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing --output table")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"gridmargin.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"gridmargin {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
