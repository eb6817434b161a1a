"""Entry point. Run with ``python -m civitally``, or pass this file to spark-submit."""

import sys

from civitally.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
