"""CLI entry point for the corpus jobs: `python -m careloom.llm list`."""

from careloom.cli import main
from careloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(areas={"Training corpus": JOBS})
