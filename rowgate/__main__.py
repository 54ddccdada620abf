"""Entry point for ``python -m rowgate`` and for ``spark-submit``."""

import sys

from rowgate.cli import main

sys.exit(main())
