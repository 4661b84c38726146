"""Command line: ``python -m ledgerscope JOB DATA_FOLDER [--out DIR] [--master URL] [--show N]``.

Runs one job over the parquet tables of a data folder and either writes the result as parquet to
``--out`` or prints its first rows.
"""

from __future__ import annotations

import argparse

from ledgerscope.catalog import JOBS
from ledgerscope.session import build_session, ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerscope", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_folder")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    ensure_checkpoint_dir(spark)
    result = JOBS[args.job](spark, args.data_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
