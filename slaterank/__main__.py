"""``python -m slaterank``: see :mod:`slaterank.cli`."""

import sys

from .cli import main

sys.exit(main())
