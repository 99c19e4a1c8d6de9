"""Fixed schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.session import configure

SCHEMAS = {
    "patent_corpus": """
        application_num STRING, application_date STRING, ipc_main STRING, cited_count STRING, family_count STRING,
        claims_num STRING, patent_value_score STRING, applicants_normal_stat STRING, country_name_stat_ch STRING,
        province STRING, city STRING, family_id STRING, priority_date STRING, patent_type STRING, legal_status STRING,
        maintained_years STRING, ipc_codes STRING, inventors STRING, title STRING, abstract STRING""",
    "patent_portfolios": """
        dataset STRING, applicants STRING, patentees STRING, ipc_codes STRING, strategic STRING, apply_date STRING,
        patent_type STRING, status STRING, cited INT, refs INT, claims INT, family INT, applicant_cnt INT,
        inventor_cnt INT, license_cnt INT, transfer_cnt INT, pledge_cnt INT, lawsuit_cnt INT, reexam_cnt INT,
        invalid_cnt INT, ent_type STRING, tech_ent STRING, ent_scale STRING, listed STRING, digital STRING,
        green STRING""",
    "entity_aliases": "alias_name STRING, parent_name STRING, relation STRING",
    "relevance_labels": "label_id BIGINT, study STRING, application_num STRING, relevant BOOLEAN",
    "run_events": """
        event_id BIGINT, thread_id STRING, run_id STRING, user_id STRING, event_type STRING, category STRING,
        content STRING, event_metadata STRING, seq BIGINT, created_at TIMESTAMP""",
    "runs": """
        run_id STRING, thread_id STRING, assistant_id STRING, user_id STRING, status STRING, model_name STRING,
        metadata_json STRING, error STRING, total_input_tokens BIGINT, total_output_tokens BIGINT, total_tokens BIGINT,
        lead_agent_tokens BIGINT, subagent_tokens BIGINT, middleware_tokens BIGINT, token_usage_by_model STRING,
        lease_expires_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP""",
    "threads_meta": """
        thread_id STRING, assistant_id STRING, user_id STRING, display_name STRING, status STRING,
        metadata_json STRING, created_at TIMESTAMP, updated_at TIMESTAMP""",
    "feedback_log": """
        feedback_id STRING, thread_id STRING, run_id STRING, user_id STRING, rating INT, comment_text STRING,
        created_at TIMESTAMP""",
    "thread_checkpoints": """
        checkpoint_id STRING, thread_id STRING, parent_id STRING, duration_only BOOLEAN, message_ids ARRAY<STRING>,
        state_writes ARRAY<STRUCT<channel: STRING, payload: STRING>>, saved_at STRING""",
    "stream_records": """
        record_id BIGINT, topic STRING, thread_id STRING, run_id STRING, event_name STRING, payload STRING,
        received_at TIMESTAMP""",
    "memory_facts": """
        fact_id STRING, user_id STRING, agent_name STRING, seq BIGINT, content STRING, category STRING,
        confidence DOUBLE, created_at STRING, expected_valid_days BIGINT, source_error STRING, revision BIGINT""",
    "memory_updates": """
        update_id BIGINT, user_id STRING, agent_name STRING, thread_id STRING, reply STRING, created_at TIMESTAMP""",
    "stored_files": """
        folder STRING, area STRING, version STRING, path STRING, modified_at TIMESTAMP, link_target STRING,
        content BINARY""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the table `name` from `path`, inferring the schema from its files if it is not in `SCHEMAS`."""
    reader = configure(spark).read
    return (reader.schema(SCHEMAS[name]) if name in SCHEMAS else reader).parquet(
        str(path)
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from `data_dir`.

    Jobs with expensive per-row parsing pass `spread` to repartition the table evenly if it `is_underpartitioned`.
    This never shuffles large tables.
    """
    df = read_parquet(spark, table_path(data_dir, name), name)
    return repartition_if_needed(df) if spread else df


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a Parquet table to the default parallelism if it `is_underpartitioned`."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(df)
        else df
    )


def is_underpartitioned(df: DataFrame) -> bool:
    """Check whether a Parquet table has too few input splits or (unsplittable) row groups to use half of the cores."""
    spark, files = df.sparkSession, df.inputFiles()
    min_partitions = spark.sparkContext.defaultParallelism // 2
    if len(files) >= min_partitions:
        return False
    return (
        sum(_count_row_groups(spark, file) for file in files) < min_partitions
        or df.rdd.getNumPartitions() < min_partitions
    )


def _count_row_groups(spark: SparkSession, file: str) -> int:
    jvm = spark._jvm
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(file))
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        spark._jsc.hadoopConfiguration(), path
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()
