"""CLI entry point, also used as the ``spark-submit`` script."""

import sys

from pressbox.cli import main

if __name__ == "__main__":
    sys.exit(main())
