"""CLI entry point for ``python -m blocktime`` and ``spark-submit``."""

import sys

from blocktime.cli import main

sys.exit(main())
