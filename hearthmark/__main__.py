"""CLI entry point for ``python -m hearthmark`` and ``spark-submit``."""

from hearthmark.cli import main

if __name__ == "__main__":
    main()
