"""Runs the command-line entry point: ``python -m ratecraft``."""

import sys

from ratecraft.cli import main

sys.exit(main())
