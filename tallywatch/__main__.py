"""Entry point for ``python -m tallywatch`` and for ``spark-submit``."""

import sys

from tallywatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
