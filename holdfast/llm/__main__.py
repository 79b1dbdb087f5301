"""Entry point for corpus jobs: ``python -m holdfast.llm JOB DATA_DIR [options]``."""

import sys

from holdfast.cli import discover_jobs, main
from holdfast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
