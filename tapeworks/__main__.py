"""CLI entry point for ``python -m tapeworks`` and ``spark-submit``."""

from tapeworks.cli import main

if __name__ == "__main__":
    main()
