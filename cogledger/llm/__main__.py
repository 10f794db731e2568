"""Run a predefined corpus job over a folder of tables."""

import inspect
from argparse import ArgumentParser

from cogledger.llm import queries
from cogledger.session import build_session


def main() -> None:
    jobs = {
        name: job
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if "data_dir" in inspect.signature(job).parameters
        and job is not queries.read_corpus_table
    }
    parser = ArgumentParser(prog="cogledger.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    jobs[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
