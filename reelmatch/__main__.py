"""CLI entry point for `python -m reelmatch` and `spark-submit`."""

from reelmatch.cli import main

main()
