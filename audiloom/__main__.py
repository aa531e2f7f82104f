"""Entry point for `python -m audiloom` and spark-submit."""

import sys

from audiloom.cli import main

sys.exit(main())
