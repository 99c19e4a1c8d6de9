"""Pipeline that turns raw documents into token files for a training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the `labels` and
`benchmark` tables. Stage outputs are materialized as Parquet, so losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm.decontamination import drop_contaminated
from tallyforge.llm.mixing import mix_documents
from tallyforge.llm.near_duplicates import drop_near_duplicates
from tallyforge.llm.recipe import (
    TOXICITY_THRESHOLD,
    TRAINING_MIX,
    export_token_ids,
    train_toxicity_model,
)
from tallyforge.llm.toxicity import drop_toxic
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it flags. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark text. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, preserving their IDs. Texts with no words are excluded."""
    return mix_documents(docs, TRAINING_MIX)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including repeats, to token files and return each row's location, length and checksum."""
    return export_token_ids(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all STAGES on the `documents` table and return the token file manifest."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs
