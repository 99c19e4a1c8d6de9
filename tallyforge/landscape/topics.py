"""LDA topic modeling of patent abstracts per time period, with topics linked across consecutive periods."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import literal, aliased_columns, is_in
from tallyforge.functions.patterns import extract_all, matches
from tallyforge.operators.lda import fit_topics, with_topic_distribution
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import union_all
from tallyforge.patents.corpus import FILED_ON
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import with_columns_once

TERM = r"\p{L}{2,}"
STOP_WORDS = ("the", "of", "and", "to", "in", "for", "with", "is", "on")
FILINGS_PER_TASK = 500_000


@dataclass(frozen=True)
class TopicSettings:
    """Topic model settings. `stage_starts` holds the start years of stages 2, 3, and so on.

    All terms are feature-hashed, using a few features per distinct term, capped at `max_features` in total.
    """

    stage_starts: Sequence[int] = (2010, 2018)
    topics: int = 8
    terms_per_topic: int = 10
    max_features: int = 1 << 20
    iterations: int = 10
    stop_words: Sequence[str] = STOP_WORDS
    seed: int = 42


def assign_topics(
    corpus: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return each filing's dominant `topic` within its `stage`, with the topic's `top_terms` and `previous_topic`.

    The models are fitted on all filings and terms. A term's weight in a topic is the sum of its occurrences, each
    weighted by the filing's probability for that topic. A filing with only stop words has a uniform distribution and
    is assigned the first topic. Each topic links to the previous stage's topic with the most top terms in common.
    """
    documents = checkpoint(_tokenize_filings(corpus, settings))
    stages = range(1, len(settings.stage_starts) + 2)
    fit_jobs = (
        partial(_with_topic_distribution, documents.where(f"stage = {stage}"), settings)
        for stage in stages
    )
    distributions = union_all(run_concurrently(corpus.sparkSession, *fit_jobs))
    dominant_topic = aliased_columns(
        topic="int(array_position(shares, array_max(shares))) - 1",
        weight="array_max(shares)",
    )
    assignments = distributions.select("application_num", "stage", *dominant_topic)
    topics = checkpoint(
        assignments.select("stage", "topic")
        .distinct()
        .join(_top_terms(distributions, settings), ["stage", "topic"], "left")
        .selectExpr("stage", "topic", "coalesce(top_terms, array()) AS top_terms")
    )
    previous_topics = topics.selectExpr(
        "stage + 1 AS stage", "topic AS candidate", "top_terms AS candidate_terms"
    )
    links = (
        topics.join(previous_topics, "stage")
        .selectExpr("*", "size(array_intersect(top_terms, candidate_terms)) AS shared")
        .where("shared > 0")
        .groupBy("stage", "topic")
        .agg(
            *aliased_columns(previous_topic="min(struct(-shared, candidate)).candidate")
        )
    )
    linked_topics = F.broadcast(topics.join(links, ["stage", "topic"], "left"))
    return assignments.join(linked_topics, ["stage", "topic"]).select(
        *assignments.columns, "top_terms", "previous_topic"
    )


def describe_topics(
    assignments: DataFrame, seed_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Summarize `assign_topics` output per stage and topic, labelled by the seed list matching the most top terms."""

    def label_score_expr(label: str, words: Sequence[str]) -> str:
        match_count = f"size(array_intersect(top_terms, {literal([word.lower() for word in words])}))"
        return f"struct(-{match_count} AS negated, {literal(label)} AS label)"

    label_scores = ", ".join(
        label_score_expr(label, words) for label, words in seed_words.items()
    )
    label = (
        f"array_min(filter(array({label_scores}), seed -> seed.negated < 0)).label"
        if label_scores
        else "string(NULL)"
    )
    return (
        assignments.groupBy("stage", "topic", "top_terms", "previous_topic")
        .agg(*aliased_columns(filings="count(*)", mean_weight="avg(weight)"))
        .selectExpr("*", f"{label} AS label")
    )


def _tokenize_filings(corpus: DataFrame, settings: TopicSettings) -> DataFrame:
    valid_filings = with_columns_once(corpus, filed_on=FILED_ON).where(
        f"filed_on IS NOT NULL AND {matches('lower(abstract)', TERM)}"
    )
    deduplicated = top_k(
        valid_filings.selectExpr("application_num", "filed_on", "abstract"),
        ["application_num"],
        "filed_on, abstract",
        1,
    )
    stage = " + ".join(
        ["1", *(f"int(year(filed_on) >= {year:d})" for year in settings.stage_starts)]
    )
    terms = f"filter({extract_all('lower(abstract)', TERM)}, term -> NOT {is_in('term', settings.stop_words)})"
    # Fitting costs far more per byte than reading, so set the partition count instead of coalescing by size. Each
    # partition adds a Python task per pass and stage, so keep the count a small multiple of the number of cores.
    num_cores = corpus.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * (1 + corpus.count() // (num_cores * FILINGS_PER_TASK))
    partitioned = deduplicated.repartition(
        num_partitions, "application_num"
    ).sortWithinPartitions("application_num")
    return partitioned.selectExpr(
        "application_num", f"{stage} AS stage", f"{terms} AS terms"
    )


def _with_topic_distribution(
    documents: DataFrame, settings: TopicSettings
) -> DataFrame:
    """Fit an LDA model for one stage and add each filing's topic distribution as `shares`."""
    (vocab_size,) = (
        documents.selectExpr("explode(terms) AS term")
        .selectExpr("approx_count_distinct(term)")
        .first()
    )
    uniform_distribution = f"array_repeat(1 / {settings.topics:d}, {settings.topics:d})"
    if not vocab_size:
        return documents.selectExpr("*", f"{uniform_distribution} AS shares")
    num_features = min(1 << (2 * vocab_size + 512).bit_length(), settings.max_features)
    vectors = HashingTF(
        numFeatures=num_features, inputCol="terms", outputCol="features"
    ).transform(documents)
    unwrapped = vectors.withColumn("bag", F.unwrap_udt("features"))
    term_counts = unwrapped.select(*documents.columns, "bag.indices", "bag.values")
    model = fit_topics(
        term_counts, num_features, settings.topics, settings.iterations, settings.seed
    )
    return checkpoint(with_topic_distribution(term_counts, model))


def _top_terms(shared: DataFrame, settings: TopicSettings) -> DataFrame:
    topic_sums = f"array({', '.join(f'sum(shares[{topic}])' for topic in range(settings.topics))})"
    weights = (
        shared.selectExpr("stage", "shares", "explode(terms) AS term")
        .groupBy("stage", "term")
        .agg(*aliased_columns(weights=topic_sums))
        .selectExpr("stage", "term", "posexplode(weights) AS (topic, weight)")
    )
    ranked_terms = top_k(
        weights, ["stage", "topic"], "weight DESC, term", settings.terms_per_topic
    )
    top_terms_agg = aliased_columns(
        top_terms="sort_array(collect_list(struct(position, term))).term"
    )
    return ranked_terms.groupBy("stage", "topic").agg(*top_terms_agg)
