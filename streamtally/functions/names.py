"""User-name normal form for spotting near-identical names.

Spark has no Unicode normalisation or full case folding built in, so this small
Arrow-batched helper computes the normal form of *distinct* names only; grouping
by it is ordinary Spark work.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need no
# installed copy of the package to run the helper.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form_of(name: str | None) -> str | None:
    """Strip surrounding white space, Unicode NFC, then full case folding."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name.strip()).casefold()


@F.pandas_udf(T.StringType())
def _normal_form_udf(names: pd.Series) -> pd.Series:
    return names.map(normal_form_of)


def normal_form(name: Column) -> Column:
    return _normal_form_udf(name)
