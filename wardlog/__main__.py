"""CLI entry point for ``python -m wardlog`` and ``spark-submit``."""

from wardlog.cli import main

main()
