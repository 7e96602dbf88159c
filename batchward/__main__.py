"""CLI entry point for ``python -m batchward`` and ``spark-submit``."""

import sys

from batchward.cli import main

if __name__ == "__main__":
    sys.exit(main())
