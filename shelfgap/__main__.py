"""Entry point for `python -m shelfgap` and for spark-submit."""

import sys

from shelfgap.cli import main

if __name__ == "__main__":
    sys.exit(main())
