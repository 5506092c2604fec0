"""Run a corpus operator on its full input table in a data directory."""

import argparse
from collections.abc import Sequence

from carestrata.catalogue import public_functions
from carestrata.cli import add_query_subcommands
from carestrata.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carestrata.llm", description=__doc__)
    add_query_subcommands(parser, public_functions(queries))
    options = parser.parse_args(argv)
    options.run(options)


if __name__ == "__main__":
    main()
