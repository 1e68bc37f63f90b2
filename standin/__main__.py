"""CLI entry point: ``python -m standin`` or ``spark-submit standin/__main__.py``."""

import sys

from standin.cli import main

if __name__ == "__main__":
    sys.exit(main())
