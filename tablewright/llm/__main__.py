"""Entry point for the text jobs, used by ``python -m tablewright.llm`` and ``spark-submit``."""

from collections.abc import Sequence

from tablewright import cli
from tablewright.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI for the text jobs and return the exit code."""
    return cli.main(argv, [queries])


if __name__ == "__main__":
    raise SystemExit(main())
