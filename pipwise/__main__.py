"""Entry point for `python -m pipwise` and spark-submit."""

import sys

from pipwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
