"""Command line: publish the scored player table, or run one query and write its result as Parquet.

    python -m prospectlens publish DATA_DIR
    python -m prospectlens run MODULE.FUNCTION DATA_DIR OUT_DIR

MODULE is one of ``pipeline``, ``model`` or ``serving`` (in ``prospectlens.plans``) and FUNCTION one of
its query functions, for example ``serving.player_cards``. The session comes from ``spark-submit`` or the
environment; ``spark.checkpoint.dir`` should name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("pipeline", "model", "serving")


def _query(spec: str):
    module, _, name = spec.partition(".")
    if module not in MODULES or not name:
        raise SystemExit(f"unknown query {spec!r}: use MODULE.FUNCTION with MODULE in {', '.join(MODULES)}")
    fn = getattr(importlib.import_module(f"prospectlens.plans.{module}"), name, None)
    if fn is None or name.startswith("_"):
        raise SystemExit(f"unknown query {spec!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="prospectlens")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="build, fit, score and publish the player table")
    pub.add_argument("data_dir")
    run = sub.add_parser("run", help="run one query and write it as Parquet")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("prospectlens").getOrCreate()
    if args.command == "publish":
        from prospectlens.plans import model

        bundle = model.publish(spark, args.data_dir)
        print(f"published run {bundle.run_id}")
    else:
        _query(args.query)(spark, args.data_dir).write.parquet(args.out_dir)
        print(f"wrote {args.out_dir}")


if __name__ == "__main__":
    main()
