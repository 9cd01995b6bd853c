"""Command-line entry for the folder-to-folder jobs: ``python -m tally JOB INPUT OUTPUT``."""

from __future__ import annotations

import argparse
import sys

from tally.plans import jobs
from tally.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally")
    parser.add_argument("job", choices=sorted(jobs.JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--stop", action="append", default=[], help="stop-word list file")
    parser.add_argument("--min-count", type=int, default=0)
    parser.add_argument("--quarantine", default=None)
    parser.add_argument("--on-error", choices=["skip", "fail"], default="skip")
    parser.add_argument("--keep-empty", action="store_true",
                        help="read log fields at their true positions")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    name = args.job
    if name == "flow_log_load" and not args.quarantine:
        parser.error("flow_log_load needs --quarantine")
    spark = build_session(args.master)
    if name == "word_frequency":
        jobs.word_frequency_job(spark, args.input, args.output, tuple(args.stop), args.min_count)
    elif name in ("term_doc_counts", "inverted_index"):
        jobs.JOBS[name](spark, args.input, args.output, tuple(args.stop))
    elif name == "postings_from_counts":
        jobs.postings_from_counts_job(spark, args.input, args.output, args.quarantine, args.on_error)
    elif name == "flow_sum":
        jobs.flow_sum_job(spark, args.input, args.output, args.quarantine, args.keep_empty,
                          args.on_error)
    elif name == "flow_log_load":
        jobs.flow_log_load_job(spark, args.input, args.output, args.quarantine).show(1000)
    else:
        jobs.JOBS[name](spark, args.input, args.output)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
