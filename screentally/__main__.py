import sys

from screentally.cli import main

sys.exit(main())
