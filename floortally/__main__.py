"""Entry point for ``python -m floortally`` and ``spark-submit``."""

import sys

from floortally.cli import main

if __name__ == "__main__":
    sys.exit(main())
