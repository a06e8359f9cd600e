import sys

from flatdock.cli import main

sys.exit(main())
