"""Apply one operator to a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimloom.llm import queries
from claimloom.llm.jobs import CORPUS_SETTINGS
from claimloom.session import build_session

OPERATORS = (
    queries.quality_rules,
    queries.quality_scores,
    queries.languages,
    queries.secret_findings,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.jaccard_groups,
    queries.deduplicated_lines,
    queries.repeated_passages,
    queries.token_counts,
    queries.packed_sequences,
    queries.collocations,
    queries.repaired_conversations,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m claimloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    for query in OPERATORS:
        name = query.__name__.replace("_", "-")
        summary = query.__doc__.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="the folder of the tables"
        )
        command.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        if query is queries.secret_findings:
            command.add_argument(
                "--ledger",
                dest="ledger_path",
                help="the folder that records what has been scanned",
            )
        command.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output = options.pop("output")
    query(
        SparkSession.getActiveSession() or build_session(settings=CORPUS_SETTINGS),
        **options
    ).write.parquet(output)


if __name__ == "__main__":
    main()
