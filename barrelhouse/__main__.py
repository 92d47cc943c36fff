"""Entry point for ``python -m barrelhouse`` and ``spark-submit``."""

import sys

from barrelhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
