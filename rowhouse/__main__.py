"""CLI entry point. Run ``python -m rowhouse`` or pass this file to ``spark-submit``."""

import sys

from rowhouse.cli import main

sys.exit(main())
