"""Entry point for ``python -m`` and ``spark-submit``."""

import sys

from backlog_gate.cli import main

if __name__ == "__main__":
    sys.exit(main())
