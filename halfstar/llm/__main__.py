"""The command line of the corpus reports: ``python -m halfstar.llm JOB --data DIR [--output DIR]``."""

from halfstar.cli import collect_jobs, main
from halfstar.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs([jobs]))
