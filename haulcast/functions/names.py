"""Place name normalization for matching regardless of accents, case and spacing."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column) -> Column:
    """Lowercase and trim a name, strip combining marks and collapse repeated spaces."""

    # Spark has no Unicode normalization. The UDF is nested so it is pickled by value for workers.
    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        def normalize(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(
                c for c in decomposed if unicodedata.category(c)[0] != "M"
            ).lower()

        return names.map(normalize, na_action="ignore")

    return F.regexp_replace(F.trim(normalize_names(name)), " {2,}", " ")
