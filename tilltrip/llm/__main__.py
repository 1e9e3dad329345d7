"""Command-line interface: ``python -m tilltrip.llm JOB DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tilltrip.llm import jobs
from tilltrip.session import build_session

JOBS = (
    jobs.quality_scores,
    jobs.language_id,
    jobs.personal_data,
    jobs.fuzzy_line_dedup,
    jobs.near_duplicates,
    jobs.benchmark_leaks,
    jobs.source_mixture,
    jobs.minimax_shards,
    jobs.huffman_tokens,
    jobs.threshold_top_k,
    jobs.whitened_embeddings,
    jobs.phrase_collocations,
    jobs.license_scan,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing results to ``OUTPUT_DIR/rows`` and artifacts to ``OUTPUT_DIR/store``."""
    parser = argparse.ArgumentParser(
        "tilltrip.llm", description="Corpus jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("output_dir", help="a new folder for the result")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
    options = parser.parse_args(argv)

    writes_files = "output_dir" in inspect.signature(options.job).parameters
    job_kwargs = {"output_dir": f"{options.output_dir}/store"} if writes_files else {}
    result_df = options.job(
        build_session(options.master), options.data_dir, **job_kwargs
    )
    result_df.write.parquet(f"{options.output_dir}/rows")


if __name__ == "__main__":
    main()
