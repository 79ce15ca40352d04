"""Entry point for ``python -m lendcurve`` and for ``spark-submit``."""

import sys

from lendcurve.cli import main

if __name__ == "__main__":
    sys.exit(main())
