"""CLI entry point: run ``python -m chatterlake`` or pass this file to ``spark-submit``."""

from chatterlake.cli import main

main()
