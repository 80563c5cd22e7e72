"""CLI entry point for the corpus jobs: `python -m tillstar.llm JOB SOURCE [options]`."""

from tillstar.cli import main
from tillstar.llm.jobs import JOBS

if __name__ == "__main__":
    main(commands=JOBS)
