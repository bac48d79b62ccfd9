"""CLI entry point for ``python -m tallycast`` and ``spark-submit``."""

import sys

from tallycast.cli import main

if __name__ == "__main__":
    sys.exit(main())
