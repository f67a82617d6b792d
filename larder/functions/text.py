"""Text normalisation that Spark SQL has no built-in for.

Unicode NFC composition is not a Spark SQL function, so it runs as a
vectorised pandas UDF (Arrow batches, not row-at-a-time). Callers apply it
to distinct values only, after an aggregation, so it never sees the raw
table rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """NFC-compose, strip surrounding white space, then full Unicode lower
    case; NULL stays NULL. ``' Oslo'``, ``'OSLO'`` and ``'oslo'`` all fold to
    ``'oslo'``, and a decomposed ``'e' + accent`` folds like ``'é'``."""
    return values.str.normalize("NFC").str.strip().str.lower()
