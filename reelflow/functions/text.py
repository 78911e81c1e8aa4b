"""Unicode text normalization for free-text tags.

Spark has no built-in Unicode normalization (NFC), so this one step runs as a
vectorized Arrow (pandas) UDF; the surrounding filters and aggregations stay
in the JVM.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this small module to the Python workers with the UDF itself, so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLANKS = re.compile(r"\s+")


def normalize_tag_text(text: str | None) -> str | None:
    """NFC form, Unicode lower case, outer white space removed, inner runs as one space."""
    if text is None:
        return None
    return _BLANKS.sub(" ", unicodedata.normalize("NFC", text).lower()).strip()


@F.pandas_udf(T.StringType())
def _normalize_batch(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_tag_text, na_action="ignore")


def normalize_tag(c: str | Column) -> Column:
    """Case-, spacing- and accent-form-insensitive version of a tag."""
    return _normalize_batch(F.col(c) if isinstance(c, str) else c)


def normalize_column_by_vocabulary(df, column: str, normalized: str):
    """``df`` with ``normalized`` added: the normalized form of ``column``.

    Free-text tags repeat heavily, so the Python normalizer runs once per
    distinct value (the vocabulary) rather than once per row; the vocabulary
    is joined back on the raw text, broadcast when the planner finds it
    small and sort-merge joined otherwise. NULL text gives NULL.
    """
    # Marked non-deterministic only so the optimizer keeps it on the
    # vocabulary: otherwise a filter on its output is copied across the join
    # equality and the UDF runs again on every row of ``df``.
    once = _normalize_batch.asNondeterministic()
    vocabulary = df.select(column).where(F.col(column).isNotNull()).distinct().withColumn(normalized, once(F.col(column)))
    return df.join(vocabulary, column, "left")
