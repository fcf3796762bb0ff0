"""Text preprocessing for LLM training: filtering, deduplication, tokenization and chat formatting.

Operators take DataFrames and return a DataFrame; ``queries`` runs them on the tables of a data root.
Output columns overwrite input columns of the same name, and all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
