"""Run one analysis job from the command line and write its result.

    python -m ledgerloom.run sales.customer_report --root /data/tables --out /data/reports/cr

``JOB`` names a ``*_job`` function in ``ledgerloom.plans`` as ``module.name``
(the ``_job`` suffix may be left out). The job reads the raw tables under
``--root``; its result is written as Parquet to ``--out``, which must not
exist yet. The same module works as a ``spark-submit`` script.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import build_session


def resolve(job: str) -> Callable[[SparkSession, str], DataFrame]:
    """The ``*_job`` function named ``module.name`` in ``ledgerloom.plans``."""
    module_name, _, name = job.partition(".")
    if not name:
        raise ValueError("JOB must look like module.name, for example sales.customer_report")
    module = importlib.import_module(f"ledgerloom.plans.{module_name}")
    fn = getattr(module, name if name.endswith("_job") else f"{name}_job", None)
    if fn is None:
        raise ValueError(f"no job {job!r}")
    return fn


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a ledgerloom analysis job.")
    parser.add_argument("job", help="module.name, for example sales.customer_report")
    parser.add_argument("--root", required=True, help="folder holding the raw tables")
    parser.add_argument("--out", required=True, help="new folder for the Parquet result")
    parser.add_argument("--master", default=None, help="Spark master (default: as configured)")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session("ledgerloom-run", master=args.master,
                          shuffle_partitions=args.shuffle_partitions)
    resolve(args.job)(spark, args.root).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
