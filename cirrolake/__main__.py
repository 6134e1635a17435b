"""Entry point for ``python -m cirrolake`` and ``spark-submit``."""

import sys

from cirrolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
