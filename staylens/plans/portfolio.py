"""Hotel portfolio: geography, contracts, segments, categories and eligibility.

Hotels sit in a fixed hierarchy hotel -> cluster -> city -> hub.  The cluster,
city and hub tables have a fixed size, so the hierarchy is resolved once at
cluster level and broadcast; the hotel tables grow with the data and are
joined by hash, letting the engine pick a broadcast only when it has measured
a side as small.

Conventions, kept from the report these analyses reproduce:

* a city is identified by its *name*; names are compared exactly, so names
  that differ in case or by a trailing blank are different cities, and two
  cities that share a name form one group;
* a hotel whose geography chain breaks has a NULL city, and the NULL city is a
  group of its own that matches itself when tables are joined on city name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.config import (
    FLAGSHIP,
    FRONTIER,
    MARKETPLACE,
    OTH,
    SMART,
    DEFAULT_PARAMS,
    ReportParams,
)
from staylens.operators.relational import decode_enum, join_null_safe, membership_flag


# --------------------------------------------------------------------------- geography

def cluster_geography(clusters: DataFrame, cities: DataFrame, hubs: DataFrame) -> DataFrame:
    """The hierarchy at cluster level: every cluster with its city and hub.

    Ids and names are those of rows that exist; they are NULL from the first
    broken link on.  Output: cluster_id, cluster_name, city_id, city_name,
    hub_id, hub_name.
    """
    c = clusters.select(
        F.col("id").alias("cluster_id"), F.col("name").alias("cluster_name"), F.col("city_id").alias("_city_ref")
    )
    ci = cities.select(
        F.col("id").alias("city_id"), F.col("name").alias("city_name"), F.col("hub_id").alias("_hub_ref")
    )
    h = hubs.select(F.col("id").alias("hub_id"), F.col("name").alias("hub_name"))
    return (
        c.join(ci, F.col("_city_ref") == F.col("city_id"), "left")
        .join(h, F.col("_hub_ref") == F.col("hub_id"), "left")
        .select("cluster_id", "cluster_name", "city_id", "city_name", "hub_id", "hub_name")
    )


def hotels_with_city(hotels: DataFrame, clusters: DataFrame, cities: DataFrame) -> DataFrame:
    """Ids of hotels whose cluster exists and whose cluster's city exists.

    This is the geography test that revenue must pass to be counted.
    """
    chain = clusters.select(F.col("id").alias("cluster_id"), "city_id").join(
        cities.select(F.col("id").alias("city_id")), "city_id"
    )
    return hotels.select(F.col("id").alias("hotel_id"), "cluster_id").join(
        F.broadcast(chain.select("cluster_id")), "cluster_id", "left_semi"
    ).select("hotel_id")


def hotel_directory(
    hotels: DataFrame, clusters: DataFrame, cities: DataFrame, hubs: DataFrame, enums: DataFrame
) -> DataFrame:
    """Every hotel with its decoded status and its cluster, city and hub."""
    geo = cluster_geography(clusters, cities, hubs)
    h = hotels.select(
        F.col("id").alias("hotel_id"), "property_code", "name", "status", "category",
        F.col("cluster_id").alias("_cluster_ref"),
    )
    h = decode_enum(h, enums, "hotels", "status", F.col("status"), "status_label")
    h = h.join(F.broadcast(geo), F.col("_cluster_ref") == F.col("cluster_id"), "left")
    return h.select(
        "hotel_id", "property_code", "name", "status", "status_label", "category",
        "cluster_id", "cluster_name", "city_id", "city_name", "hub_id", "hub_name",
    )


def live_hotels(
    hotels: DataFrame, clusters: DataFrame, cities: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Live hotels with their property code and city name (NULL if unknown).

    Every live hotel appears once, whatever its geography.
    """
    city_of_cluster = clusters.select(F.col("id").alias("_cid"), F.col("city_id").alias("_city_ref")).join(
        cities.select(F.col("id").alias("_city_ref"), F.col("name").alias("city_name")), "_city_ref", "left"
    ).select("_cid", "city_name")
    live = hotels.where(F.col("status") == params.live_status)
    return live.join(F.broadcast(city_of_cluster), live["cluster_id"] == F.col("_cid"), "left").select(
        F.col("id").alias("hotel_id"), "property_code", "city_name"
    )


# --------------------------------------------------------------------------- contracts

def current_contracts(
    hotels: DataFrame,
    details: DataFrame,
    agreements: DataFrame,
    clusters: DataFrame,
    cities: DataFrame,
    hubs: DataFrame,
    enums: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Smart-type contracts valid on ``as_of`` for live, non-excluded hotels.

    One row per contract-validity row (repeats kept); validity includes both
    ends and a NULL bound fails.  A hotel may have several rows.
    """
    as_of = F.lit(params.as_of)
    valid = details.where((F.col("valid_from") <= as_of) & (F.col("valid_till") >= as_of))
    smart = agreements.where(F.col("agreement_type").isin(list(params.smart_agreement_types))).select(
        F.col("id").alias("_agreement_id"), "agreement_type", F.col("default_rooms").alias("contracted_rooms")
    )
    live = hotels.where(
        (F.col("status") == params.live_status) & ~F.col("id").isin(list(params.excluded_smart_hotels))
    ).select(
        F.col("id").alias("_hotel_id"), "property_code", F.col("name").alias("hotel_name"),
        "status", F.col("cluster_id").alias("_cluster_ref"),
    )
    out = (
        valid.join(smart, F.col("agreement_id") == F.col("_agreement_id"))
        .join(live, F.col("hotel_id") == F.col("_hotel_id"))
    )
    out = decode_enum(out, enums, "agreements", "agreement_type", F.col("agreement_type"), "contract_type")
    out = decode_enum(out, enums, "hotels", "status", F.col("status"), "status_label")
    geo = cluster_geography(clusters, cities, hubs)
    out = out.join(F.broadcast(geo), F.col("_cluster_ref") == F.col("cluster_id"), "left")
    return out.select(
        "hotel_id", "property_code", "hotel_name", "agreement_id", "contracted_rooms",
        "valid_from", "valid_till", "contract_type",
        F.col("cluster_name").alias("cluster"), "cluster_id",
        F.col("city_name").alias("city"), F.col("hub_name").alias("hub"),
        F.col("status_label").alias("status"),
    )


# --------------------------------------------------------------------------- segments

def segment_flags(
    live: DataFrame,
    hotels: DataFrame,
    contracts: DataFrame,
    taggings: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Live hotels with one boolean per segment, before precedence.

    ``is_smart``: the hotel holds a current smart contract; ``is_flagship``:
    category is flagship; ``is_oth``: flagship and the name contains the OTH
    fragment in any letter case; ``is_frontier``: tagged with exactly the
    frontier tag.  Output: hotel_id, property_code, name, city_name and the
    four flags.
    """
    attrs = hotels.select(F.col("id").alias("hotel_id"), "name", "category")
    base = live.join(attrs, "hotel_id")
    base = membership_flag(base, contracts.select("hotel_id"), "hotel_id", "is_smart")
    frontier_ids = taggings.where(F.col("tag_name") == params.frontier_tag).select(
        F.col("taggable_id").alias("hotel_id")
    )
    base = membership_flag(base, frontier_ids, "hotel_id", "is_frontier")
    flagship = F.coalesce(F.col("category") == params.flagship_category, F.lit(False))
    oth = flagship & F.coalesce(
        F.lower(F.col("name")).contains(params.oth_name_fragment.lower()), F.lit(False)
    )
    return base.select(
        "hotel_id", "property_code", "name", "city_name",
        "is_frontier", "is_smart", oth.alias("is_oth"), flagship.alias("is_flagship"),
    )


def hotel_segments(flags: DataFrame) -> DataFrame:
    """Distinct (hotel, segment) memberships; frontier hotels keep only Frontier."""
    not_frontier = ~F.col("is_frontier")
    segments = F.array_compact(
        F.array(
            F.when(F.col("is_frontier"), F.lit(FRONTIER)),
            F.when(not_frontier & F.col("is_smart"), F.lit(SMART)),
            F.when(not_frontier & F.col("is_oth"), F.lit(OTH)),
            F.when(not_frontier & F.col("is_flagship"), F.lit(FLAGSHIP)),
        )
    )
    return flags.select("hotel_id", "property_code", F.explode(segments).alias("segment"))


def hotel_category(flags: DataFrame) -> DataFrame:
    """Live hotels with one category by precedence Frontier, Smart, OTH, Flagship.

    Keeps every column of ``flags`` and adds ``hotel_cat``; a hotel in no
    segment is Marketplace.
    """
    cat = (
        F.when(F.col("is_frontier"), F.lit(FRONTIER))
        .when(F.col("is_smart"), F.lit(SMART))
        .when(F.col("is_oth"), F.lit(OTH))
        .when(F.col("is_flagship"), F.lit(FLAGSHIP))
        .otherwise(F.lit(MARKETPLACE))
    )
    return flags.withColumn("hotel_cat", cat)


def hotel_categories(flags: DataFrame) -> DataFrame:
    """Every live hotel with exactly one ``hotel_cat``."""
    return hotel_category(flags).select("hotel_id", "property_code", "name", "hotel_cat")


# --------------------------------------------------------------------------- eligibility

def cleared_sheet_codes(sheet: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Sheet rows that clear a property for the programme.

    The row with the smallest ``row_no`` repeats the sheet header and is
    skipped, whatever it holds.  A row is kept when its flag is exactly the
    cleared text; nothing is trimmed or case-folded.  Output: row_no,
    property_code.
    """
    first_row = sheet.select(F.min("row_no")).scalar()
    return sheet.where(
        (F.col("row_no") > first_row) & (F.col("flag") == params.sheet_cleared_flag)
    ).select("row_no", "property_code")


def flagged_smart_hotels(categorised: DataFrame, cleared: DataFrame) -> DataFrame:
    """Smart hotels whose property code the sheet clears, with their city.

    Codes are compared exactly; a NULL code never matches; a code cleared in
    several rows still gives one row per hotel.
    """
    codes = cleared.select("property_code").where(F.col("property_code").isNotNull()).distinct()
    return (
        categorised.where(F.col("hotel_cat") == SMART)
        .join(codes, "property_code", "left_semi")
        .select("hotel_id", "property_code", "city_name")
    )


def city_eligibility(offers: DataFrame, live: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per city: live hotels with any offer, and sheet-cleared Smart hotels.

    Cities missing from either count are dropped; the NULL city matches itself.
    Hotel ids are unique in both inputs, so a row count is a distinct count.
    """
    offered = offers.select("hotel_id").where(F.col("hotel_id").isNotNull()).distinct()
    eligible = (
        live.join(offered, "hotel_id", "left_semi")
        .groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("total_eligible"))
    )
    c3 = flagged.groupBy("city_name").agg(F.count(F.lit(1)).alias("total_c3_smart"))
    return join_null_safe(eligible, c3, ["city_name"]).select(
        "city_name", "total_eligible", "total_c3_smart"
    )


def contracted_by_city(contracts: DataFrame) -> DataFrame:
    """Contracted hotels per city name, repeated for every hub of that name."""
    per_city = contracts.groupBy("city").agg(F.count_distinct("hotel_id").alias("n"))
    pairs = contracts.select("city", "hub").distinct()
    return join_null_safe(pairs, per_city, ["city"]).select(
        F.col("city").alias("city_name"), "n", "hub"
    )


# --------------------------------------------------------------------------- mixes

def contract_type_mix(contracts: DataFrame) -> DataFrame:
    """Current Smart contracts, hotels and contracted rooms per hub and type.

    Rooms are summed over distinct (hotel, agreement) pairs, so a repeated
    validity row does not count twice.
    """
    pairs = contracts.select("hub", "contract_type", "hotel_id", "agreement_id", "contracted_rooms").distinct()
    return pairs.groupBy("hub", "contract_type").agg(
        F.count_distinct("hotel_id").alias("hotels"),
        F.count_distinct("agreement_id").alias("contracts"),
        F.coalesce(F.sum("contracted_rooms"), F.lit(0)).cast("bigint").alias("rooms"),
    )


def frontier_hotels(live: DataFrame, taggings: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Live frontier-tagged hotels, how often and when they were first tagged."""
    tags = (
        taggings.where(F.col("tag_name") == params.frontier_tag)
        .groupBy(F.col("taggable_id").alias("hotel_id"))
        .agg(F.count(F.lit(1)).alias("tag_count"), F.min("created_at").alias("first_tagged_at"))
    )
    return live.join(tags, "hotel_id").select(
        "hotel_id", "property_code", "city_name", "tag_count", "first_tagged_at"
    )


def city_category_mix(categorised: DataFrame) -> DataFrame:
    """Live hotels per city name and category."""
    return categorised.groupBy("city_name", "hotel_cat").agg(F.count(F.lit(1)).alias("hotels"))


def category_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Live hotels whose category differs between two report dates."""
    b = before.select("hotel_id", "property_code", F.col("hotel_cat").alias("cat_before"))
    a = after.select("hotel_id", F.col("hotel_cat").alias("cat_after"))
    return b.join(a, "hotel_id").where(F.col("cat_before") != F.col("cat_after")).select(
        "hotel_id", "property_code", "cat_before", "cat_after"
    )


def city_name_hub_groups(cities: DataFrame, hubs: DataFrame) -> DataFrame:
    """Groups of hubs linked by a shared exact city name.

    Every hub of a name is linked to the smallest hub of that name (a star,
    not all pairs), and groups are the connected components of those links.
    """
    from staylens.operators.graph import connected_components

    hub_ids = hubs.select(F.col("id").alias("hub_id"))
    named = (
        cities.where(F.col("name").isNotNull())
        .join(hub_ids, "hub_id")
        .select("name", "hub_id")
        .distinct()
    )
    anchors = named.groupBy("name").agg(F.min("hub_id").alias("anchor"))
    edges = named.join(anchors, "name").where(F.col("hub_id") != F.col("anchor")).select(
        F.col("hub_id").alias("src"), F.col("anchor").alias("dst")
    )
    comp = connected_components(hub_ids.withColumnRenamed("hub_id", "id"), edges, "id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        hubs.select(F.col("id").alias("hub_id"), F.col("name").alias("hub_name"))
        .join(comp.withColumnRenamed("id", "hub_id"), "hub_id")
        .join(sizes, "component")
        .select("hub_id", "hub_name", F.col("component").alias("group_id"), "group_size")
    )
