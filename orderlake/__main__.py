"""Run a job from the command line: ``python -m orderlake --help``."""

import sys

from orderlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
