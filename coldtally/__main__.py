"""Entry point for ``python -m coldtally`` and ``spark-submit``."""

import sys

from coldtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
