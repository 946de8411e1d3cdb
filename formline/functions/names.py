"""Normalize names for matching regardless of case, accents, Unicode form and spacing."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim


def normalize_name(name: Column) -> Column:
    """Strip accents, lowercase the name, and collapse and trim spaces. Punctuation is preserved.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct names.
    """

    @pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    unaccented = regexp_replace(decompose(name), r"\p{Mn}", "")
    return trim(regexp_replace(lower(unaccented), " +", " "))
