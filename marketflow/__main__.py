"""Entry point for `python -m marketflow` and spark-submit."""

import sys

from marketflow.cli import main

sys.exit(main())
