"""Text corpus preprocessing for language models: scan, filter, deduplicate, archive and tokenize.

Operators take a DataFrame or a text column. They all treat null text as an empty string and
process whole documents. ``queries`` applies each operator to the tables in a data directory. No other
part of the library depends on this package.
"""

import sys

from tabforge.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
