"""CLI entry point for ``python -m tablegate`` and ``spark-submit tablegate/__main__.py``."""

import sys

from tablegate.cli import main

if __name__ == "__main__":
    sys.exit(main())
