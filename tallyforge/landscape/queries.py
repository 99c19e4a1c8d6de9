"""Patent landscape queries over a data directory containing `patent_corpus`. Defaults to the carbon fibre study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.landscape import (
    cleaning,
    geography,
    organisations,
    players,
    retrieval,
    risks,
    strategies,
    study,
    topics,
    trends,
    value,
)
from tallyforge.landscape.retrieval import FIBRE_SEARCH, FIBRE_TAXONOMY, Search
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.delimited import parse_csv_columns
from tallyforge.sources.files import filter_by_file_name, read_stored_files
from tallyforge.sources.saved import SavedTable, load, save
from tallyforge.sources.tables import read_table

# Topic label -> seed words used to assign that label.
SEED_WORDS = {
    "fibre making": [
        "fibre",
        "precursor",
        "spinning",
        "carbonization",
        "filament",
        "原丝",
        "纤维",
    ],
    "resins": ["resin", "epoxy", "curing", "hardener", "polymer", "固化"],
    "forming": ["prepreg", "mould", "mandrel", "成型"],
    "batteries": ["battery", "electrode", "anode", "电池", "电极"],
}


def _read_corpus(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "patent_corpus", spread)


def landscape_dataset_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the deduplicated, normalized and indexed family table used as input to landscape studies."""
    aliases = read_table(spark, data_dir, "entity_aliases")
    output_dir = output_dir or scratch_folder(spark, "families")
    return study.build_dataset(
        _read_corpus(spark, data_dir), aliases, FIBRE_TAXONOMY, output_dir
    )


def landscape_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keywords: Sequence[str] = FIBRE_SEARCH.keywords,
    classes: Sequence[str] = FIBRE_SEARCH.classes,
    applicants: Sequence[str] = FIBRE_SEARCH.applicants,
    exclusions: Sequence[str] = FIBRE_SEARCH.exclusions,
) -> DataFrame:
    """Retrieve one technology's filings and save the datasets for its landscape report."""
    search = Search(keywords, classes, applicants, exclusions)
    return study.run_study(
        _read_corpus(spark, data_dir),
        search,
        FIBRE_TAXONOMY,
        output_dir or scratch_folder(spark, "study"),
    )


def patent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate filings to one representative record per patent family."""
    return cleaning.collapse_families(_read_corpus(spark, data_dir, spread=True))


def applicant_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every applicant name through chains of aliases and subsidiaries to its ultimate parent."""
    return cleaning.resolve_applicants(
        _read_corpus(spark, data_dir), read_table(spark, data_dir, "entity_aliases")
    )


def inventor_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate same-name inventors by organisation, and report their family counts and active years."""
    return cleaning.inventor_affiliations(
        _read_corpus(spark, data_dir), read_table(spark, data_dir, "entity_aliases")
    )


def patent_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing fields, malformed codes and inconsistent names."""
    return cleaning.quality_report(_read_corpus(spark, data_dir))


def technology_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag filings with supply-chain branch, technical effect, applicant type and country code."""
    return retrieval.index_filings(
        _read_corpus(spark, data_dir, spread=True), FIBRE_TAXONOMY
    )


def patent_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = FIBRE_SEARCH.keywords,
    classes: Sequence[str] = FIBRE_SEARCH.classes,
    applicants: Sequence[str] = FIBRE_SEARCH.applicants,
    exclusions: Sequence[str] = FIBRE_SEARCH.exclusions,
) -> DataFrame:
    """Search filings by keyword, class code and applicant, filtering out those with an exclusion term."""
    return retrieval.search_filings(
        _read_corpus(spark, data_dir), Search(keywords, classes, applicants, exclusions)
    )


def cooccurrence_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weighted co-applicant and co-classification networks."""
    return players.cooccurrence(_read_corpus(spark, data_dir))


def collaboration_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applicants by their centrality in the co-applicant network."""
    return players.compute_centrality(_read_corpus(spark, data_dir))


def patent_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patent transfers from original applicants to current holders."""
    return players.transfer_flows(read_table(spark, data_dir, "patent_portfolios"))


def applicant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 applicants by family count, worldwide and per country, with concentration ratios."""
    return players.concentration(_read_corpus(spark, data_dir))


def applicant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each applicant's filing volume, quality metrics, new subclasses and most frequent inventor."""
    return players.profile_applicants(_read_corpus(spark, data_dir))


def filing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count families and applicants per year and technology class, with turning points and life-cycle stage."""
    return trends.lifecycle(_read_corpus(spark, data_dir))


def technology_effect_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate technology classes, technical effects and five-year periods, with all marginal totals."""
    return trends.effect_matrix(_read_corpus(spark, data_dir), FIBRE_TAXONOMY)


def policy_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the policies listed in reports by country, year and type, and correlate them with patent filings."""
    policy_files = filter_by_file_name(
        read_stored_files(spark, data_dir, "report"), "policies.csv"
    )
    return trends.policy_activity(
        parse_csv_columns(policy_files, trends.POLICY_COLUMNS),
        _read_corpus(spark, data_dir),
    )


def geographic_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute family counts and shares at world, country, province and city level."""
    return geography.funnel(_read_corpus(spark, data_dir))


def regional_profiles(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the top applicants, subclasses, patent types and legal statuses, worldwide and per region."""
    return geography.regional_profiles(
        _read_corpus(spark, data_dir, spread=True), top_n
    )


def technology_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag where each province is under-represented in the ten largest subclasses worldwide."""
    return geography.regional_gaps(_read_corpus(spark, data_dir))


def patent_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each filing's value on seven indicators and bucket filings into five equal-sized tiers."""
    return value.value_tiers(_read_corpus(spark, data_dir))


def value_tiers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per country and value tier."""
    return value.tier_counts(patent_value_tiers(spark, data_dir))


def topic_evolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit topics for each period, link them across consecutive periods and save the topic assignments."""
    output_dir = output_dir or scratch_folder(spark, "topics")
    return save(
        topics.assign_topics(_read_corpus(spark, data_dir)),
        f"{output_dir}/filing_topics",
    )


def stage_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each period's topics with their terms, size, predecessor and seed label.

    Reuses the topic assignments in `output_dir` if they exist, and fits new topics otherwise.
    """
    is_fitted = output_dir and SavedTable(spark, f"{output_dir}/filing_topics").exists()
    assignments = (
        load(spark, f"{output_dir}/filing_topics")
        if is_fitted
        else topic_evolution(spark, data_dir, output_dir)
    )
    return topics.describe_topics(assignments, SEED_WORDS)


def classification_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed main class codes, and backfill missing ones from the filing's other codes or its family."""
    return cleaning.backfill_main_codes(_read_corpus(spark, data_dir))


def patent_search_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three studies' Boolean searches over keywords, classes, applicants and inventors in one pass."""
    return strategies.study_hits(
        _read_corpus(spark, data_dir, spread=True), strategies.STUDIES
    )


def patent_search_quality(
    spark: SparkSession,
    data_dir: str,
    min_precision: float = 0.85,
    min_recall: float = 0.85,
) -> DataFrame:
    """Measure the precision and recall of each study's search against hand-labelled filings."""
    corpus = _read_corpus(spark, data_dir, spread=True)
    labels = read_table(spark, data_dir, "relevance_labels")
    return strategies.evaluate_search_quality(
        corpus, labels, strategies.LABELLED_STUDIES, min_precision, min_recall
    )


def patent_risk_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warn_from: int = 2026,
    warn_until: int = 2028,
) -> DataFrame:
    """Save patent barriers per market and technology, with their value, top owner and upcoming expiries."""
    aliases = read_table(spark, data_dir, "entity_aliases")
    config = risks.RiskWatchConfig(warning_years=(warn_from, warn_until))
    return risks.write_risk_report(
        _read_corpus(spark, data_dir),
        aliases,
        output_dir or scratch_folder(spark, "barriers"),
        config,
    )


def class_period_density(
    spark: SparkSession, data_dir: str, period_years: int = 5
) -> DataFrame:
    """Count families per technology subclass and period over all filings, as a dense heat map with totals."""
    return trends.class_density(_read_corpus(spark, data_dir), period_years)


def regional_maintenance_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of patent maintenance years at world, country, province and city level."""
    return geography.maintenance_years(_read_corpus(spark, data_dir))


def origin_market_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patent families by country of origin and filing market."""
    return geography.origin_flows(_read_corpus(spark, data_dir), FIBRE_TAXONOMY)


def applicant_rivals(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Find each organisation's closest competitors or potential partners by portfolio similarity."""
    return organisations.find_competitors(
        _read_corpus(spark, data_dir),
        read_table(spark, data_dir, "entity_aliases"),
        top_n,
    )


def inventor_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each organisation's inventors into teams by joint filings, with each team's lead and family count."""
    return organisations.inventor_teams(
        _read_corpus(spark, data_dir), read_table(spark, data_dir, "entity_aliases")
    )
