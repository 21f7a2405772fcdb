"""CLI entry point for ``python -m stopclock`` and ``spark-submit``."""

import sys

from stopclock.cli import main

if __name__ == "__main__":
    sys.exit(main())
