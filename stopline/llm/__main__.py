"""Run a named corpus query: python -m stopline.llm QUERY DATA_DIR OUTPUT_PATH."""

import argparse
from collections.abc import Sequence

from stopline.llm.queries import QUERIES
from stopline.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a directory of tables and write the result to a new Parquet directory."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        "stopline.llm",
        description="\n".join(
            f"{name:20}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("data_dir", help="holds the tables, each as NAME.parquet")
    parser.add_argument("output_path", help="must not exist yet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output_path
    )


if __name__ == "__main__":
    main()
