"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from worklens.session import ship_by_value

ship_by_value(sys.modules[__name__])
