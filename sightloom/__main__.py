"""Run a job with ``python -m sightloom`` or ``spark-submit``."""

from sightloom.cli import main

if __name__ == "__main__":
    main()
