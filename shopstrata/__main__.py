"""CLI entry point. Run ``python -m shopstrata`` or pass this file to ``spark-submit``."""

import sys

from shopstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
