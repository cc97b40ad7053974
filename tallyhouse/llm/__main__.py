"""Run a corpus query on a directory of Parquet tables and write the full result."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import temporary_results

QUERIES = (
    queries.quality_verdicts,
    queries.secret_spans,
    queries.near_duplicate_groups,
    queries.formatted_chats,
    queries.token_counts_after_masking,
    queries.encoding_digests,
    queries.personal_data_spans,
    queries.near_duplicate_vectors,
    queries.packed_sequences,
    queries.repeated_passage_cuts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents, embeddings or conversations.parquet",
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with temporary_results(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
