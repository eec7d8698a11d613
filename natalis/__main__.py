"""Entry point for ``python -m natalis``."""

import sys

from natalis.cli import main

sys.exit(main())
