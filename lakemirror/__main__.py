import sys

from lakemirror.cli import main

sys.exit(main())
