"""CLI entry point for ``python -m millwright`` and ``spark-submit``."""

import sys

from millwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
