"""CLI entry point for `python -m wardbook` and `spark-submit`."""

import sys

from wardbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
