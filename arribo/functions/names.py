"""Canonical form of names, for spotting variants of one stored name.

Unicode normalisation and full case folding have no built-in Spark
expression, so they run as an Arrow-batched pandas UDF.  Callers apply it
to distinct names only (dimension-sized), never to every feed row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _canon(s):
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().casefold()


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """NFC form, leading and trailing white space removed, case-folded."""
    return names.map(_canon, na_action="ignore")
