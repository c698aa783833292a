"""Operators for building training data from a corpus of documents."""

import sys

from tillsight.session import ship_by_value

ship_by_value(sys.modules[__name__])
