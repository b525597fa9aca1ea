"""CLI entry point for `python -m cardhouse` and spark-submit."""

import sys

from cardhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
