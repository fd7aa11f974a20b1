"""CLI entry point for ``python -m locusflow`` and ``spark-submit``."""

from locusflow.cli import main

main()
