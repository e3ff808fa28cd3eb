"""Run a job with ``python -m callmetrics`` or ``spark-submit``."""

from callmetrics.cli import main

if __name__ == "__main__":
    main()
