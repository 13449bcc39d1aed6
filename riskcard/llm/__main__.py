"""Command-line interface: ``python -m riskcard.llm JOB DATA_DIR``."""

from riskcard.cli import discover_jobs, main
from riskcard.llm import jobs

if __name__ == "__main__":
    main(available=discover_jobs([jobs]))
