import sys

from tallycast.cli import main

sys.exit(main())
