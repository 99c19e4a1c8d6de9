"""Named queries that run the corpus operators with production settings on the full tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm import (
    chat,
    decontamination,
    mixing,
    recipe,
    token_counts,
    toxicity,
    url_filter,
)
from tallyforge.llm.embedding_duplicates import embedding_components
from tallyforge.llm.encoding import get_tokenizer_path
from tallyforge.llm.line_dedup import remove_repeated_lines
from tallyforge.llm.near_duplicates import cluster_duplicates
from tallyforge.sources.tables import read_table


def token_id_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as ORC token files and return each document's offset, token count and checksum."""
    return recipe.export_token_ids(
        read_table(spark, data_dir, "documents"), output, tokenizer_dir
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and out-of-vocabulary words in each document."""
    vocabulary = token_counts.load_vocabulary(
        get_tokenizer_path(recipe.PIECE_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with the default chat template, including the span and loss mask of each turn."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each document's text by removing line sequences that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents"), recipe.REPEAT_MIN_CHARS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(
        docs, recipe.train_toxicity_model(docs, data_dir), recipe.TOXICITY_THRESHOLD
    )
    return scores.selectExpr(
        "doc_id", f"{recipe.HELD_OUT} AS held_out", "score", "predicted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_duplicates(read_table(spark, data_dir, "documents")).drop("n_rows")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many times each document is sampled in the training mix."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), recipe.TRAINING_MIX
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a cluster of near duplicates with the same label."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), recipe.COSINE_THRESHOLD
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules and the spam vocabulary."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), recipe.SITE_RULES
    )
