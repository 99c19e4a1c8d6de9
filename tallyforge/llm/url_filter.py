"""URL-based page filtering using site rules, with a weighted term vocabulary as the fallback."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import (
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
)

# Unambiguous adult, gambling, pharmacy and piracy spam terms. A single match blocks a URL.
STRICT_TERMS = """
    camgirl casino casinos cialis hentai keygen milf porn porno pornography sportsbook viagra warez xxx
""".split()
# Terms from the same categories that also have legitimate uses. Two distinct matches block a URL.
SOFT_TERMS = """
    ads adult bet bets betting crack dating erotic escort escorts gambling jackpot lottery nude payday pharmacy pills
    poker replica roulette sex sexy slots spam torrent webcam
""".split()
# Promotional terms. One blocks a URL when combined with a soft term; otherwise four distinct matches are required.
SPAM_TERMS = "bonus cash cheap click discount free hot instant live loans prize track win winner".split()


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked by one strict term, or by at least `min_soft` distinct soft terms whose total weight reaches
    `threshold`.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft: int = 2
    threshold: float = 1.0


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for the path prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


SPAM_VOCABULARY = UrlVocabulary(
    STRICT_TERMS, dict.fromkeys(SOFT_TERMS, 0.75) | dict.fromkeys(SPAM_TERMS, 0.25)
)


def match_url_terms(url_expr: str, vocabulary: UrlVocabulary) -> Column:
    """Return a struct of a URL's sorted, distinct `strict_terms` and `soft_terms`, and the total `soft_weight`.

    The full URL is percent-decoded, lowercased and scanned once with Aho-Corasick, regardless of vocabulary size.
    Matches adjacent to a letter are ignored, so "casino24" matches but "essex" and "alphabet" do not.
    """
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {
        term.lower(): weight
        for term, weight in vocabulary.soft.items()
        if term.lower() not in strict_terms
    }
    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {
            "strict_terms": terms_type,
            "soft_terms": terms_type,
            "soft_weight": pa.float64(),
        }
    )

    @F.arrow_udf(
        "strict_terms ARRAY<STRING>, soft_terms ARRAY<STRING>, soft_weight DOUBLE"
    )
    def scan_urls(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_terms(url: str) -> tuple[list[str], list[str], float]:
            text = f" {unquote(url).lower()} "
            matches = automaton.iter(text) if len(automaton) else ()
            matched_terms = {
                term
                for end, term in matches
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            }
            soft_matches = sorted(matched_terms - strict_terms)
            return (
                sorted(matched_terms & strict_terms),
                soft_matches,
                sum(soft_weights[term] for term in soft_matches),
            )

        return (
            pa.array(list(map(match_terms, urls.to_pylist())), result_type)
            for urls in batches
        )

    return scan_urls(F.expr(f"coalesce(make_valid_utf8({url_expr}), '')"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = SPAM_VOCABULARY,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, without a shuffle.

    Returns one row per input row with `page_id`, `host`, `path`, `rule`, `verdict` and the `match_url_terms` fields.
    Duplicate rows are preserved and other input columns are ignored.

    The host follows the first "://" and is ASCII-lowercased; the path extends from the host to "?" or "#". Both are
    empty if `url` is null or has no "://". The longest matching rule takes precedence, and block overrides allow for
    rules with the same name. If no rule matches, the vocabulary determines the verdict, so a null URL is allowed.
    """

    def build_rule_condition(rule: SiteRule) -> str:
        return f"endswith('.' || host, {literal('.' + rule.host.lower())}) AND startswith(path, {literal(rule.path)})"

    def extract_url_part(group: int) -> str:
        return f"coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {group}), '')"

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow")
    )
    blocked_by_rule = is_in(
        "rule", [rule.name for rule in rules if rule.verdict == "block"]
    )
    blocked_by_terms = f"""size(strict_terms) > 0
        OR size(soft_terms) >= {vocabulary.min_soft:d} AND soft_weight >= {literal(vocabulary.threshold)}"""
    host_expr = f"translate({extract_url_part(1)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return (
        pages.select(
            "page_id",
            *aliased_columns(host=host_expr, path=extract_url_part(2)),
            match_url_terms("url", vocabulary).alias("hits"),
        )
        .selectExpr(
            "*",
            "hits.*",
            f"string({first_matching_label((build_rule_condition(rule), rule.name) for rule in sorted_rules)}) AS rule",
        )
        .selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            f"if(if(rule IS NULL, {blocked_by_terms}, {blocked_by_rule}), 'block', 'allow') AS verdict",
            "hits.*",
        )
    )
