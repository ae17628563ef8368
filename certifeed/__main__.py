import sys

from certifeed.cli import main

sys.exit(main())
