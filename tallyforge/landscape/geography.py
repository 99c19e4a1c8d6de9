"""Geographic distribution of patent filings and regional technology gap analysis."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import (
    first_matching_label,
    literal,
    aliased_columns,
)
from tallyforge.functions.text import trim_to_null
from tallyforge.functions.values import round_for_comparison, parse_integer
from tallyforge.landscape.retrieval import Taxonomy, country_labels
from tallyforge.operators.joins import (
    null_safe_join,
    with_group_aggregates,
    with_global_aggregates,
)
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import explode_facets
from tallyforge.patents.corpus import (
    APPLICANTS,
    COUNTRY,
    FAMILY,
    FILED_ON,
    IS_INVENTION,
    IS_VALID,
    SUBCLASSES,
)
from tallyforge.plans.sharing import with_columns_once, share_exchange

LEVELS = ["world", "country", "province", "city"]
_PLACE_COLUMNS = [
    f"{literal(LEVELS)}[size(place)] AS level",
    *(f"get(place, {index}) AS {level}" for index, level in enumerate(LEVELS[1:])),
]

# Facet name -> SQL expression for a corpus row's array of labels.
PROFILE_FACETS = {
    "applicant": APPLICANTS,
    "subclass": SUBCLASSES,
    "patent_type": f"array({trim_to_null('patent_type')})",
    "legal_status": f"array({trim_to_null('legal_status')})",
}


def _explode_geo_levels(corpus: DataFrame) -> DataFrame:
    """Explode each row into one row per geographic level it belongs to.

    `place` is a prefix of [country, province, city], and is empty at the world level.
    """
    with_places = with_columns_once(
        corpus,
        places=f"array({COUNTRY}, {trim_to_null('province')}, {trim_to_null('city')})",
    )
    max_depth_expr = first_matching_label(
        ((f"places[{depth}] IS NULL", depth) for depth in range(3)), 3
    )
    levels = with_places.selectExpr(
        "*", f"{FAMILY} AS family", f"explode(sequence(0, {max_depth_expr})) AS depth"
    )
    return levels.selectExpr("*", "slice(places, 1, depth) AS place")


def funnel(corpus: DataFrame) -> DataFrame:
    """Count distinct families at world, country, province and city level, with each region's share of its parent."""
    flags = aliased_columns(
        valid=f"bool_or({IS_VALID})", invention=f"bool_or({IS_INVENTION})"
    )
    place_families = _explode_geo_levels(corpus).groupBy("place", "family").agg(*flags)
    # Add a placeholder so the world-level row exists even when the corpus is empty.
    world_row = corpus.sparkSession.sql(
        "SELECT array() AS place, NULL AS family, false AS valid, false AS invention"
    )
    measures = aliased_columns(
        families="count(family)",
        valid_families="count_if(valid)",
        invention_families="count_if(invention)",
    )
    counts = share_exchange(
        place_families.union(world_row).groupBy("place").agg(*measures)
    )
    parents = counts.selectExpr("place AS parent", "families AS parent_families")
    children = counts.selectExpr(
        "*", "if(size(place) > 0, slice(place, 1, size(place) - 1), NULL) AS parent"
    )
    return null_safe_join(children, parents, ["parent"], "left").selectExpr(
        *_PLACE_COLUMNS,
        "families",
        "valid_families",
        "invention_families",
        "families / parent_families AS parent_share",
    )


def regional_profiles(corpus: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top applicants, subclasses, patent types and legal statuses for each region in `funnel`."""
    labels = explode_facets(
        _explode_geo_levels(corpus), ["place", "family"], PROFILE_FACETS
    ).where("label IS NOT NULL")
    counts = labels.groupBy("place", "facet", "label").agg(
        *aliased_columns(families="count(DISTINCT family)")
    )
    top_labels = top_k(counts, ["place", "facet"], "families DESC, label", top_n)
    return top_labels.selectExpr(
        *_PLACE_COLUMNS, "facet", "position", "label", "families"
    )


def maintenance_years(corpus: DataFrame, long_term_years: int = 10) -> DataFrame:
    """For each region in `funnel`, count families by the maximum maintenance `years` of their filings there."""
    years_expr = parse_integer("maintained_years")
    families = (
        _explode_geo_levels(corpus)
        .groupBy("place", "family")
        .agg(*aliased_columns(years=f"max(if({years_expr} >= 0, {years_expr}, NULL))"))
    )
    counts = families.groupBy("place", "years").agg(
        *aliased_columns(families="count(*)")
    )
    non_null_count_expr = "sum(nvl2(years, families, NULL))"
    return with_group_aggregates(
        counts,
        ["place"],
        mean_years=f"sum(double(years) * families) / {non_null_count_expr}",
        ten_year_share=f"sum(if(years >= {long_term_years:d}, families, 0)) / {non_null_count_expr}",
    ).selectExpr(*_PLACE_COLUMNS, "* EXCEPT (place)")


def origin_flows(corpus: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count families by origin (country of first filing) and filing market, with origin and market shares.

    Only countries in the taxonomy are included, which bounds the size of the arrays and window partitions.
    """
    filings = corpus.selectExpr(
        f"{FAMILY} AS family",
        f"{FILED_ON} AS filed_on",
        "application_num",
        f"explode({country_labels(f'lower({COUNTRY})', taxonomy)}) AS market",
    )
    origin_expr = (
        "min(struct(filed_on IS NULL, filed_on, application_num, market)).market"
    )
    return (
        filings.groupBy("family")
        .agg(*aliased_columns(origin=origin_expr, markets="collect_set(market)"))
        .selectExpr("origin", "explode(markets) AS market")
        .groupBy("origin", "market")
        .agg(*aliased_columns(families="count(*)"))
        .selectExpr(
            "*",
            "families / max(families) OVER (PARTITION BY origin) AS origin_share",
            "families / sum(families) OVER (PARTITION BY market) AS market_share",
        )
    )


def regional_gaps(corpus: DataFrame, top_n: int = 10) -> DataFrame:
    """Compare local and global family shares for each province and each of the `top_n` subclasses worldwide."""
    # A null province means worldwide and a null subclass means all subclasses, so one aggregation yields all totals.
    cube_rows = corpus.selectExpr(
        f"{FAMILY} AS family",
        "province",
        f"explode(array_append({SUBCLASSES}, NULL)) AS subclass",
    ).selectExpr(
        "family",
        "subclass",
        f"explode(array_distinct(array({trim_to_null('province')}, NULL))) AS province",
    )
    counts = share_exchange(
        cube_rows.groupBy("province", "subclass").agg(
            *aliased_columns(families="count(DISTINCT family)")
        )
    )

    # Take one extra row because the global total sorts ahead of the top subclasses.
    top_subclasses = top_k(
        counts.where("province IS NULL"),
        [],
        "families DESC, subclass NULLS FIRST",
        top_n + 1,
    )
    province_totals = counts.where(
        "province IS NOT NULL AND subclass IS NULL"
    ).selectExpr("province", "families AS all_local")
    province_subclasses = with_global_aggregates(
        province_totals,
        top_subclasses,
        all_world="max(families)",
        hot="collect_list(struct(subclass, position - 1 AS world_rank, families AS world_families))",
    ).selectExpr("* EXCEPT (hot)", "inline(hot)")
    return (
        province_subclasses.where("world_rank > 0")
        .join(counts, ["province", "subclass"], "left")
        .selectExpr(
            "province",
            "subclass",
            "world_rank",
            "world_families",
            "coalesce(families, 0) AS local_families",
            "(local_families / all_local) / (world_families / all_world) AS share_ratio",
            f"{round_for_comparison('share_ratio')} < 1 AS is_gap",
        )
    )
