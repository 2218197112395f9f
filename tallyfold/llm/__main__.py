"""Entry point for running the corpus jobs with `python -m tallyfold.llm` or `spark-submit`."""

from tallyfold.cli import main
from tallyfold.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
