"""CLI entry point for `python -m usagemill` and spark-submit."""

import sys

from usagemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
