"""Run one corpus job with its production settings and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from screentally.llm import queries
from screentally.session import build_session

JOBS = (
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_model_scores,
    queries.license_scan,
    queries.simhash_duplicates,
    queries.embedding_duplicates,
    queries.chunk_fingerprints,
    queries.source_mix,
    queries.token_round_trip,
    queries.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m screentally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data",
            help="the folder of documents.parquet, labels.parquet and embeddings.parquet",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
