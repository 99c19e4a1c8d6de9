"""Parsing and deduplication of the raw patent corpus: string-typed rows from overlapping vendor exports."""

from pyspark.sql import DataFrame

from tallyforge.functions.patterns import extract
from tallyforge.functions.text import split_entries, is_blank, trim_to_null
from tallyforge.functions.values import parse_date, parse_integer
from tallyforge.operators.ranking import top_k
from tallyforge.plans.sharing import with_columns_once


def extract_subclasses(codes: str) -> str:
    """Return SQL for the distinct subclasses (first four characters) in a semicolon-delimited list of IPC codes."""
    return (
        f"array_distinct(transform({split_entries(codes, ';')}, code -> left(code, 4)))"
    )


# SQL expressions over corpus columns, shared across analyses.
FAMILY = f"if({is_blank('family_id')}, application_num, family_id)"
FILED_ON = parse_date("application_date")
APPLICANTS = split_entries("applicants_normal_stat", ",")
LOWER_APPLICANTS = split_entries("lower(applicants_normal_stat)", ",")
INVENTORS = split_entries("inventors", ";")
CODES = split_entries("ipc_codes", ";")
SUBCLASSES = extract_subclasses("ipc_codes")
IPC_CLASS = f"nullif({extract('ipc_main', '^([A-H][0-9][0-9])')}, '')"
COUNTRY = trim_to_null("country_name_stat_ch")
IS_VALID = "(legal_status <=> '有效')"
IS_INVENTION = "(patent_type <=> '发明')"

# Typed metric -> the vendor's raw string column.
METRICS = {
    "cited": "cited_count",
    "family": "family_count",
    "claims": "claims_num",
    "value_score": "patent_value_score",
}


def deduplicate_filings(corpus: DataFrame, first_year: int = 2000) -> DataFrame:
    """Return one typed row per application filed in `first_year` or later.

    Exports contain conflicting duplicates, so keep the row with the earliest filing date and break ties by the
    smallest raw values. The result is deterministic regardless of input order or repeated rows.
    """
    raw_columns = [
        "application_date",
        "ipc_main",
        *METRICS.values(),
        "applicants_normal_stat",
        "country_name_stat_ch",
    ]
    filings = with_columns_once(
        corpus.select("application_num", *raw_columns), filed_on=FILED_ON
    ).where(f"year(filed_on) >= {first_year:d}")
    order_by = ", ".join(
        f"{column} NULLS LAST" for column in ["filed_on", *raw_columns]
    )
    return top_k(filings, ["application_num"], order_by, 1).selectExpr(
        "application_num",
        "filed_on",
        "coalesce(left(ipc_main, 4), '') AS subclass",
        *(f"{parse_integer(column)} AS {metric}" for metric, column in METRICS.items()),
        "applicants_normal_stat AS applicants",
        "country_name_stat_ch AS country",
    )
