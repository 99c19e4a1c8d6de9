"""Production settings for the corpus operators, shared by the named queries and the pipeline."""

from pyspark.sql import DataFrame

from tallyforge.llm import mixing, token_files, toxicity, url_filter
from tallyforge.llm.encoding import get_tokenizer_path
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.tables import read_table

ID_VOCABULARY, END_ID = "word_bpe_49k.json", 2
PIECE_VOCABULARY = "piece_bpe_32k.model"
# Hold out a quarter of the gold labels from training to evaluate the classifier.
HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
TOXICITY_THRESHOLD = 0.3
# Boilerplate is usually short, so remove repeats of any length. Only runs of empty lines (paragraph breaks) are kept.
REPEAT_MIN_CHARS = 1
COSINE_THRESHOLD = 0.93
TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), total_share=1.5, max_copies=2)
SITE_RULES = (
    url_filter.SiteRule("allow", "org"),
    url_filter.SiteRule("block", "example.org", "/es/"),
    url_filter.SiteRule("block", "example.org", "/en/1"),
    url_filter.SiteRule("allow", "com", "/fr/"),
    url_filter.SiteRule("block", "com", "/de/"),
)


def export_token_ids(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return a manifest with `doc_id`, `start`, `n_tokens` and `ids_crc32` for each row."""
    output = output or scratch_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, output, get_tokenizer_path(ID_VOCABULARY, tokenizer_dir), END_ID
    )
    tokens_df = token_files.read_token_files(docs.sparkSession, output)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32")
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs` and the gold labels in `data_dir`, excluding holdout labels."""
    return toxicity.train_toxicity(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(f"NOT ({HELD_OUT})"),
    )
