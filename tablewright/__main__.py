"""Entry point for ``python -m tablewright`` and for ``spark-submit``."""

from tablewright.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
