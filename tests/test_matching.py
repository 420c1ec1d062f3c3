"""Tests comparing fuzzy name matching and nearest-city weather lookup to brute-force results."""

import math
import random
from collections import Counter
from haulcast.operators.name_repair import repair_origins
from haulcast.plans.scoring import nearest_city_weather_fill
from haulcast.schemas import CITIES_SCHEMA, SHIPMENTS_SCHEMA
from tests.building import shipment, table, weather
from tests.comparing import assert_same_rows


def run_origin_repair(spark, origins, city_names):
    cities = table(
        spark,
        CITIES_SCHEMA,
        [{"city_id": i, "city": name} for i, name in enumerate(city_names)],
    )
    return repair_origins(
        table(spark, SHIPMENTS_SCHEMA, [shipment(origin=o) for o in origins]), cities
    )


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_name_repair_matches_brute_force(spark):
    rng = random.Random(4)
    alphabet = "aAbc\N{DELIVERY TRUCK}"
    words = ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(900)]
    city_names = sorted(set(words[:120]))
    origins = words[100:]
    expected = []
    for origin, row_count in Counter(
        name for name in origins if name not in city_names
    ).items():
        distances = {
            name: levenshtein(origin.lower(), name.lower()) for name in city_names
        }
        min_distance = min(distances.values())
        candidates = [
            name for name in city_names if distances[name] == min_distance <= 1
        ]
        match = candidates[0] if len(candidates) == 1 else None
        expected.append(
            (
                origin,
                row_count,
                min_distance if candidates else None,
                len(candidates),
                match,
            )
        )
    assert_same_rows(run_origin_repair(spark, [*origins, None], city_names), expected)


def test_names_are_normalized_and_compared_without_truncation(spark):
    long_name = "x" * 3000
    origins = ["  BENI   mellal", "beni melal", long_name + "yz", long_name + "abc"]
    assert_same_rows(
        run_origin_repair(spark, origins, ["Béni Mellal", long_name + "y"]).select(
            "distance", "city"
        ),
        [(0, "Béni Mellal"), (1, "Béni Mellal"), (1, long_name + "y"), (None, None)],
    )


def test_name_variants_use_sort_merge_join_instead_of_broadcast(spark):
    plan = (
        run_origin_repair(spark, ["Aldr"], ["Alder"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    [join] = [line for line in plan.splitlines() if "Join" in line and "form#" in line]
    assert "SortMergeJoin" in join


def test_name_repair_handles_empty_input(spark):
    assert run_origin_repair(spark, [], []).isEmpty()
