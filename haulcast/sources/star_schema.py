"""A star schema for BI tools: a fact table with surrogate keys, and its dimension tables."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from haulcast.frames import create_empty_dataframe
from haulcast.operators.hot_keys import skew_join, with_bucketed_running_total
from haulcast.schemas import FACT_SCHEMA, INT, LONG, ROUTE_KEYS, STRING, build_schema
from haulcast.session import map_concurrently
from haulcast.sources.lake import Lake
from haulcast.sources.parquet import DENSE_CODEC, scan_parquet, write_parquet
from haulcast.workspace import ScratchFolder

# Natural key columns of each dimension.
DIMENSIONS = {"city": ("city",), "route": ROUTE_KEYS, "truck": ("truck_id",)}
# Maps each foreign key in the fact table to its dimension and the source columns it replaces.
FACT_KEYS = {
    "route_key": ("route", ROUTE_KEYS),
    "origin_key": ("city", ("origin",)),
    "destination_key": ("city", ("destination",)),
    "truck_key": ("truck", ("truck_id",)),
}

# The foreign key used to count fact rows for each dimension.
_COUNTED_KEYS = {"city": "origin_key", "route": "route_key", "truck": "truck_key"}
# A power of two, so a bitmask can select the bucket. ``pmod`` is nullable, and the null check
# Spark would add to one of the two row-numbering branches prevents scan reuse.
_NUMBERING_BUCKETS = 4096


class StarSchema:
    """A fact table overwritten on every load, with append-only dimensions so keys stay stable.

    Natural keys are matched exactly. A null natural key, including a route with a null endpoint,
    has no dimension member and gets a null surrogate key.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._journal = lake.journal("star_schema")

    def publish(self, facts: DataFrame, cities: DataFrame, routes: DataFrame) -> None:
        """Assign surrogate keys to new dimension members and overwrite the fact table.

        Members come from the stored ``facts`` and both catalogs. A load is committed only once it
        completes; the next call reruns an interrupted load.
        """
        with ScratchFolder(self._lake.spark, "table") as scratch:
            fact_routes, trucks = _stage_distinct_routes_and_trucks(facts, scratch)
            self._load(
                facts.select(*FACT_SCHEMA.names),
                fact_routes,
                trucks,
                _get_catalog_members(cities, routes),
            )

    def _load(
        self,
        facts: DataFrame,
        routes: DataFrame,
        trucks: DataFrame,
        catalogs: dict[str, DataFrame],
    ) -> None:
        """Run one load, looking up city and route keys per distinct route, not per fact row."""
        last_load = self._last_load()
        load_id = last_load["load"] + 1

        def append_new_members(dim: str) -> int:
            natural_keys = DIMENSIONS[dim]
            source_df = trucks if dim == "truck" else routes
            referenced = [
                source_df.select(*columns)
                for key_dim, columns in FACT_KEYS.values()
                if key_dim == dim
            ]
            members = (
                reduce(DataFrame.union, referenced, catalogs[dim]).dropna().distinct()
            )
            numbered_df = with_bucketed_running_total(
                members.join(self.dimension(dim), list(natural_keys), "left_anti"),
                "place",
                F.lit(1),
                keys=[],
                slices=F.xxhash64(*natural_keys).bitwiseAND(_NUMBERING_BUCKETS - 1),
                order=natural_keys,
            )
            new_members = numbered_df.select(
                *natural_keys, (F.col("place") + last_load[dim]).alias("member_key")
            )
            observation = Observation()
            new_members = new_members.observe(
                observation, F.max("member_key").alias("last_key")
            )
            write_parquet(
                new_members, self._path(f"dim_{dim}/first_load={load_id}"), DENSE_CODEC
            )
            return observation.get["last_key"] or last_load[dim]

        def with_foreign_key(df: DataFrame, key: str) -> DataFrame:
            dim, columns = FACT_KEYS[key]
            members = self._members(dim, load_id).drop("first_load").toDF(*columns, key)
            return skew_join(df, members, columns, "left")

        max_keys = dict(
            zip(
                DIMENSIONS,
                map_concurrently(
                    self._lake.spark, append_new_members, list(DIMENSIONS)
                ),
            )
        )
        route_lookup = reduce(
            with_foreign_key, ["route_key", "origin_key", "destination_key"], routes
        )
        keyed_facts = skew_join(
            _with_route_struct(facts),
            _with_route_struct(route_lookup),
            ["road"],
            "left",
        ).drop("road")
        keyed_facts = with_foreign_key(keyed_facts, "truck_key").drop("truck_id")
        write_parquet(keyed_facts, self._path("fact"), DENSE_CODEC)
        self._journal.put(f"{load_id:09d}", {"load": load_id, **max_keys})

    def dimension(self, dim: str) -> DataFrame:
        """Read a dimension: each member's natural key, ``member_key`` and ``first_load`` ID."""
        return self._members(dim, self._last_load()["load"])

    def fact(self) -> DataFrame:
        """Read the fact table with its surrogate keys."""
        return scan_parquet(self._lake.spark, self._path("fact"))

    def named_fact(self) -> DataFrame:
        """Return the facts as published, joining the dimensions to restore natural keys."""
        facts = self.fact()
        for key, (dim, columns) in FACT_KEYS.items():
            if dim != "route":
                members = self.dimension(dim).drop("first_load").toDF(*columns, key)
                facts = skew_join(facts, members, [key], "left")
        return facts.select(*FACT_SCHEMA.names)

    def member_usage(self, cities: DataFrame, routes: DataFrame) -> DataFrame:
        """Return each dimension member, whether it is ``listed`` in a catalog, and its fact count.

        Cities are counted by origin only.
        """
        catalogs = _get_catalog_members(cities, routes)

        def describe_members(dim: str) -> DataFrame:
            natural_keys = DIMENSIONS[dim]
            catalog = cities.select("city") if dim == "city" else catalogs[dim]
            return (
                self.dimension(dim)
                .join(
                    catalog.distinct().withColumn("listed", F.lit(True)),
                    list(natural_keys),
                    "left",
                )
                .select(
                    F.lit(dim).alias("kind"),
                    F.col(natural_keys[0]).alias("member_name"),
                    F.get(F.array(*natural_keys), 1).alias("destination"),
                    "member_key",
                    F.isnotnull("listed").alias("listed"),
                    "first_load",
                )
            )

        keys_df = self.fact().select(
            *[F.col(key).alias(dim) for dim, key in _COUNTED_KEYS.items()]
        )
        join_keys = ["kind", "member_key"]
        fact_counts = (
            keys_df.unpivot([], keys_df.columns, *join_keys).groupBy(*join_keys).count()
        )
        all_members = reduce(DataFrame.union, map(describe_members, DIMENSIONS))
        return all_members.join(fact_counts, join_keys, "left").select(
            *all_members.columns, F.zeroifnull("count").alias("fact_count")
        )

    def _members(self, dim: str, load_id: int) -> DataFrame:
        schema = build_schema(
            **dict.fromkeys(DIMENSIONS[dim], STRING), member_key=LONG, first_load=INT
        )
        if not load_id:
            return create_empty_dataframe(self._lake.spark, schema)
        dim_df = scan_parquet(self._lake.spark, self._path(f"dim_{dim}"), schema)
        return dim_df.filter(F.col("first_load") <= load_id)

    def _last_load(self) -> dict[str, int]:
        return self._journal.latest() or dict.fromkeys(["load", *DIMENSIONS], 0)

    def _path(self, table: str) -> str:
        return self._lake.path(f"gold/star/{table}")


def _stage_distinct_routes_and_trucks(
    facts: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Stage the distinct routes and trucks, including nulls, in a single scan of ``facts``."""
    grouped = facts.groupingSets([ROUTE_KEYS, ["truck_id"]], *ROUTE_KEYS, "truck_id")
    is_route = F.grouping("truck_id") == 1
    staged_df = scratch.store(
        grouped.agg(is_route.alias("is_road")), partition_by="is_road"
    )
    return staged_df.filter("is_road").select(*ROUTE_KEYS), staged_df.filter(
        "NOT is_road"
    ).select("truck_id")


def _with_route_struct(df: DataFrame) -> DataFrame:
    """Replace origin and destination with a ``road`` struct, used as a null-safe join key."""
    return df.withColumn("road", F.struct(*ROUTE_KEYS)).drop(*ROUTE_KEYS)


def _get_catalog_members(cities: DataFrame, routes: DataFrame) -> dict[str, DataFrame]:
    """Return catalog members by dimension. Cities include route endpoints; trucks are empty."""
    return {
        "city": cities.select("city").union(
            routes.select(F.explode(F.array(*ROUTE_KEYS)))
        ),
        "route": routes.select(*ROUTE_KEYS),
        "truck": create_empty_dataframe(
            cities.sparkSession, build_schema(truck_id=STRING)
        ),
    }
