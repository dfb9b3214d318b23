"""Entry point for `python -m cohortmill` and spark-submit."""

from cohortmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
