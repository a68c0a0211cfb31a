"""Run a job with ``python -m clickledger`` or ``spark-submit``."""

from clickledger.cli import main

if __name__ == "__main__":
    main()
