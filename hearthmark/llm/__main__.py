"""CLI entry point for the corpus jobs: ``python -m hearthmark.llm JOB DATA_DIR [options]``."""

from hearthmark.cli import main
from hearthmark.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
