"""Entry point for ``python -m riskcard`` and ``spark-submit``."""

from riskcard.cli import main

if __name__ == "__main__":
    main()
