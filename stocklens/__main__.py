import sys

from stocklens.cli import main

sys.exit(main())
