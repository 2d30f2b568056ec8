"""Entry point for `python -m wardgrid` and for spark-submit."""

import sys

from wardgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
