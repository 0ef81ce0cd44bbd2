"""Entry point for ``python -m walkshed`` and spark-submit."""

import sys

from walkshed.cli import main

if __name__ == "__main__":
    sys.exit(main())
