"""CLI entry point for ``python -m seasonloom`` and ``spark-submit``."""

from seasonloom.cli import main

if __name__ == "__main__":
    main()
