"""Competitor similarity and inventor team detection for organisations after entity resolution."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.landscape.cleaning import with_owners
from tallyforge.operators.graphs import connected_components
from tallyforge.operators.joins import null_safe_join, with_group_aggregates
from tallyforge.operators.neighbours import nearest_by_cosine
from tallyforge.operators.ranking import top_k
from tallyforge.patents.corpus import CODES, FAMILY, INVENTORS, LOWER_APPLICANTS
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import share_exchange


def _build_portfolios(owner_filings: DataFrame) -> DataFrame:
    """Build a sparse vector of main `groups` and family `counts` for each owner.

    Groups are sorted by ascending number of owners. Identical portfolios share the same `node` hash.
    """
    counts = (
        owner_filings.selectExpr("owner", "family", "explode(groups) AS main_group")
        .groupBy("owner", "main_group")
        .agg(*aliased_columns(families="double(count(DISTINCT family))"))
    )
    portfolio_expr = "sort_array(collect_list(struct(owners, main_group, families)))"
    return (
        with_group_aggregates(counts, ["main_group"], owners="count(*)")
        .groupBy("owner")
        .agg(
            *aliased_columns(held=portfolio_expr, norm="sqrt(sum(families * families))")
        )
        .selectExpr(
            "owner",
            "held.main_group AS groups",
            "held.families AS counts",
            "norm",
            "xxhash64(held) AS node",
        )
    )


def _nearest_owners(portfolios: DataFrame, k: int) -> DataFrame:
    """Return the `k` most similar owners for each distinct portfolio (`node`), including its own owners."""
    distinct_portfolios = checkpoint(
        top_k(portfolios, ["node"], "owner", k)
        .groupBy("node", "groups", "counts", "norm")
        .agg(*aliased_columns(owners="collect_list(owner)", first_owner="min(owner)"))
    )
    vectors = distinct_portfolios.selectExpr(
        "node", "first_owner AS name", "groups AS features", "counts", "norm"
    )
    scored = (
        nearest_by_cosine(vectors, k)
        .join(distinct_portfolios.selectExpr("node AS other", "owners"), "other")
        .selectExpr(
            "node", "explode(owners) AS rival", "similarity", "shared AS shared_groups"
        )
    )
    return top_k(scored, ["node"], "similarity DESC, rival", k).drop("position")


def find_competitors(
    corpus: DataFrame, aliases: DataFrame, top_n: int = 5
) -> DataFrame:
    """Find the `top_n` most similar other owners for each owner, and flag pairs that have co-filed.

    Uses the exact cosine similarity of family counts per main group.
    """
    applicant_filings = corpus.selectExpr(
        "if(contains(applicants_normal_stat, ','), md5(applicants_normal_stat), NULL) AS applicant_list",
        f"{FAMILY} AS family",
        f"array_distinct(transform({CODES}, code -> substring_index(code, '/', 1))) AS groups",
        f"explode({LOWER_APPLICANTS}) AS applicant",
    )
    owner_filings = checkpoint(
        with_owners(applicant_filings, aliases).select(
            "owner", "applicant_list", "family", "groups"
        )
    )
    portfolios = checkpoint(_build_portfolios(owner_filings))
    candidates = portfolios.select("owner", "node").join(
        _nearest_owners(portfolios, top_n + 1), "node"
    )
    ranked = checkpoint(
        top_k(
            candidates.where("rival != owner"),
            ["owner"],
            "similarity DESC, rival",
            top_n,
        )
    )
    applicant_lists = (
        owner_filings.where("applicant_list IS NOT NULL")
        .select("owner", "applicant_list")
        .distinct()
    )
    co_filers = ranked.join(applicant_lists, "owner").join(
        applicant_lists.toDF("rival", "applicant_list"),
        ["rival", "applicant_list"],
        "semi",
    )
    flagged = ranked.join(
        co_filers.selectExpr("owner", "rival", "true AS joint").distinct(),
        ["owner", "rival"],
        "left",
    )
    return flagged.selectExpr(
        "owner",
        "position",
        "rival",
        "similarity",
        "shared_groups",
        "joint <=> true AS co_filed",
    )


def inventor_teams(corpus: DataFrame, aliases: DataFrame) -> DataFrame:
    """Group each owner's inventors into teams, with each team's lead, size and family count.

    Teams are connected components of the co-inventor graph. Each inventor is linked to the filing's first inventor
    by name, which connects them all without generating every pair.
    """
    applicant_filings = corpus.selectExpr(
        f"explode({LOWER_APPLICANTS}) AS applicant",
        f"{FAMILY} AS family",
        f"{INVENTORS} AS inventors",
    )
    edges = checkpoint(
        with_owners(applicant_filings, aliases)
        .selectExpr(
            "owner",
            "family",
            "array_min(inventors) AS first",
            "explode(inventors) AS inventor",
        )
        .selectExpr(
            "struct(owner, inventor) AS node",
            "struct(owner, first AS inventor) AS colleague",
            "family",
        )
    )
    with_components = edges.join(
        connected_components(edges.drop("family")), "node", "left"
    )
    member_families = share_exchange(
        with_components.selectExpr(
            "node", "coalesce(component, node) AS team", "family"
        ).distinct()
    )
    members = member_families.groupBy("node", "team").agg(
        *aliased_columns(families="count(*)")
    )
    lead_expr = "min(struct(-families, node)).node.inventor"
    teams = with_group_aggregates(
        members, ["team"], team_lead=lead_expr, team_size="count(*)"
    )
    team_totals = member_families.groupBy("team").agg(
        *aliased_columns(team_families="count(DISTINCT family)")
    )
    return null_safe_join(teams, team_totals, ["team"]).selectExpr(
        "node.*", "* EXCEPT (node, team)"
    )
