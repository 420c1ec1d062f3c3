"""Fuzzy matching of misspelt origins to known cities within an edit distance of one.

Two names are one edit apart exactly when deleting a character from one gives the other, or deleting
the character at the same position from both makes them equal. Equi-joining on these deletion
variants avoids a pairwise comparison of names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.functions.names import fold_name
from haulcast.operators.hot_keys import skew_join
from haulcast.workspace import materialize

# Edit codes for variants. A positive code is the 1-based position of a substitution.
_SAME, _LETTER_MISSING, _LETTER_ADDED = 0, -1, -2
_DIGEST_LENGTH = 64


def repair_origins(shipments: DataFrame, cities: DataFrame) -> DataFrame:
    """Match each unknown origin to the closest known cities at an edit ``distance`` of 0 or 1.

    Uses Levenshtein distance, ignoring accents, case and spacing. ``city`` is set only when there
    is exactly one candidate and is null for ambiguous matches.
    """
    unknown_origins = (
        shipments.dropna(subset="origin")
        .groupBy("origin")
        .agg(F.count("*").alias("shipment_rows"))
        .join(cities.select(F.col("city").alias("origin")), "origin", "left_anti")
    )
    names = materialize(
        unknown_origins.unionByName(
            cities.select("city_id", "city"), allowMissingColumns=True
        )
        .withColumn("folded", fold_name(F.coalesce("origin", "city")))
        .withColumn("origin_key", _hash_if_long(F.col("origin")))
    )
    origins = names.dropna(subset="origin").drop("city_id", "city")
    known_cities = names.dropna(subset="city")

    city_variants = (
        _generate_deletion_variants(
            known_cities, "city_id", shortened=_LETTER_MISSING, whole=_LETTER_ADDED
        )
        .groupBy("edit", "form")
        .agg(F.count("*").alias("candidates"), F.min("city_id").alias("city_id"))
    )
    origin_variants = _generate_deletion_variants(
        origins, "origin_key", shortened=_LETTER_ADDED, whole=_LETTER_MISSING
    )
    # A city one edit away matches on exactly one variant, so summing never double-counts it.
    is_exact = F.col("edit") == _SAME
    candidate_count = F.coalesce(
        F.sum(F.when(is_exact, F.col("candidates"))), F.sum("candidates")
    )
    # Force a sort-merge join: Spark uses the pre-explode size and would broadcast the variants.
    best_matches = (
        skew_join(origin_variants, city_variants.hint("merge"), ["edit", "form"])
        .groupBy("origin_key")
        .agg(
            F.min((~is_exact).cast("int")).alias("distance"),
            candidate_count.alias("candidate_count"),
            F.when(candidate_count == 1, F.max_by("city_id", is_exact)).alias(
                "city_id"
            ),
        )
    )
    city_matches = skew_join(
        best_matches, known_cities.select("city_id", "city"), ["city_id"], "left"
    )
    return (
        origins.join(city_matches, "origin_key", "left")
        .select("origin", "shipment_rows", "distance", "candidate_count", "city")
        .fillna(0, ["candidate_count"])
    )


def _generate_deletion_variants(
    names: DataFrame, key: str, shortened: int, whole: int
) -> DataFrame:
    """Return each normalised name and its single-character deletions, tagged with edit codes."""
    name = F.col("folded")
    pos = F.col("place")
    one = F.lit(1)
    variant = F.when(pos == 0, name).otherwise(F.overlay(name, F.lit(""), pos, one))
    # Deleting any character of a run such as "ll" gives the same variant, which must count once.
    is_repeated_char = (pos > 1) & (name.substr(pos, one) == name.substr(pos - 1, one))
    edit_codes = (
        F.when(pos == 0, F.lit([_SAME, whole]))
        .when(is_repeated_char, F.array(pos))
        .otherwise(F.array(pos, F.lit(shortened)))
    )
    return (
        names.select(
            key, name, F.explode(F.sequence(F.lit(0), F.length(name))).alias("place")
        )
        .select(
            key, pos, _hash_if_long(variant).alias("form"), edit_codes.alias("edits")
        )
        .select(key, "form", F.explode("edits").alias("edit"))
    )


def _hash_if_long(text: Column) -> Column:
    """Hash long text with SHA-256 so the total size of a name's variants grows only linearly."""
    return F.when(F.length(text) < _DIGEST_LENGTH, text).otherwise(F.sha2(text, 256))
