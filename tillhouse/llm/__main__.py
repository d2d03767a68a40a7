"""Run a corpus job: ``python -m tillhouse.llm JOB DATA_DIR [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import get_session
from tillhouse.sources.scratch import tidy_scratch

JOBS = (
    queries.warc_round_trip,
    queries.page_main_text,
    queries.document_languages,
    queries.document_quality,
    queries.simhash_groups,
    queries.document_secrets,
    queries.document_likelihoods,
    queries.source_mixture,
    queries.packed_sequences,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="a folder of NAME.parquet input tables")
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with tidy_scratch():
        result = args.job(get_session(), args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
