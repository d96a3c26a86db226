"""CLI entry point. Run ``python -m widesift`` or pass this file to ``spark-submit``."""

import sys

from widesift.cli import main

sys.exit(main())
