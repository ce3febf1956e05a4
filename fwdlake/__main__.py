"""CLI entry point. Run `python -m fwdlake` or pass this file to spark-submit."""

import sys

from fwdlake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
