"""CLI entry point for ``python -m shelfstat`` and ``spark-submit``."""

from shelfstat.cli import main

if __name__ == "__main__":
    main()
