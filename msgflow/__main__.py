import sys

from msgflow.cli import main

sys.exit(main())
