"""CLI entry point for ``python -m tremorline`` and ``spark-submit``."""

import sys

from tremorline.cli import main

if __name__ == "__main__":
    sys.exit(main())
