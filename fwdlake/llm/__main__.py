"""Run one corpus query from the command line: `python -m fwdlake.llm QUERY CORPUS_FOLDER OUTPUT_FOLDER`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fwdlake.llm import queries
from fwdlake.locations import Location
from fwdlake.session import get_spark_session
from fwdlake.sinks.outputs import publish_parquet

_QUERIES = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.archived_pages,
    queries.url_verdicts,
    queries.source_mix,
    queries.nearest_neighbours,
    queries.toxicity_scores,
    queries.document_token_counts,
    queries.document_languages,
    queries.document_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="fwdlake.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("corpus", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    target = Location(
        SparkSession.getActiveSession() or get_spark_session(), args.output
    )
    target.require_new()
    publish_parquet(args.query(target.spark, args.corpus), target)


if __name__ == "__main__":
    main()
