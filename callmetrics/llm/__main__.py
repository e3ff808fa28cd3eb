"""Run a corpus job with ``python -m callmetrics.llm``."""

from callmetrics.cli import main
from callmetrics.llm.jobs import JOBS

if __name__ == "__main__":
    main(subjects={"corpus": {job.__name__: job for job in JOBS}})
