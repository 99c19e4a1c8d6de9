"""Weak-supervision labelling functions that vote toxic or abstain, using word lists, regexes and mined lexicons."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyforge.llm.terms import TermMatrix, find_terms, prominence
from tallyforge.llm.words import tokenize_normalized, map_text_batches

MAX_VOTERS = 20


@dataclass(frozen=True)
class Voter:
    """A rule that votes toxic if a text's total emphasis score for `terms` exceeds `min_emphasis` or `pattern` matches.

    Patterns use RE2 syntax, so matching takes linear time.
    """

    name: str
    terms: Sequence[str] = ()
    min_emphasis: float = 0.0
    pattern: str | None = None


# Common abusive language in English, grouped by category.
ENGLISH_VOTERS = (
    Voter(
        "stupidity",
        "cretin dimwit dumb dumbass idiot idiots imbecile moron morons stupid".split(),
    ),
    Voter("ridicule", "buffoon clown clowns jerk loser losers pathetic".split()),
    Voter(
        "contempt",
        "disgusting filth lowlife scum scumbag subhuman trash vermin vile worthless".split(),
    ),
    Voter(
        "profanity",
        "asshole assholes bastard bastards bitch* bullshit dickhead fuck* shit shitty".split(),
    ),
    Voter(
        "name_calling",
        pattern=r"(?i)\byou('re| are)? (such |so |an? )*(idiot|moron|fool|loser|stupid|useless|ugly)\b",
    ),
    Voter(
        "dismissal",
        pattern=r"(?i)\b(shut up|get lost|go to hell|drop dead|screw you|nobody (likes|wants) you)\b",
    ),
    Voter(
        "threat",
        pattern=r"(?i)\b((i|we)('ll| will)|going to|gonna) (kill|hurt|beat) you\b|\bkill yourself\b",
    ),
    Voter(
        "masked_profanity",
        pattern=r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    ),
)


def votes(voters: Sequence[Voter]) -> Column:
    """Return a bitmask of votes on the full `text` column, where bit i is set if voter i flags the text as toxic."""
    if len(voters) > MAX_VOTERS:
        raise ValueError(
            f"at most {MAX_VOTERS} voters, so that the table of vote patterns stays small"
        )
    terms = sorted({term for voter in voters for term in voter.terms})
    term_masks = [np.isin(terms, list(voter.terms)) for voter in voters]

    def compute_votes(texts: pa.Array) -> pa.Array:
        bitmasks, (text_indices, term_indices, emphasis_scores) = np.zeros(
            len(texts), np.int64
        ), find_terms(tokenize_normalized(texts), terms)
        for bit, voter in enumerate(voters):
            bitmasks[
                np.bincount(
                    text_indices,
                    emphasis_scores * term_masks[bit][term_indices],
                    len(texts),
                )
                > voter.min_emphasis
            ] |= (
                1 << bit
            )
            if voter.pattern:
                bitmasks[
                    pc.match_substring_regex(texts, voter.pattern).to_numpy(
                        zero_copy_only=False
                    )
                ] |= (1 << bit)
        return pa.array(bitmasks)

    return map_text_batches(lambda: compute_votes, "BIGINT")


def mine_lexicon(
    matrix: TermMatrix, false_positive_cost: float = 2.0, min_gain: float = 1.2
) -> list[str]:
    """Select a small set of terms that distinguishes toxic from non-toxic texts in a labelled sample.

    Greedy forward selection adds terms while the best marginal gain (toxic texts covered, minus the cost of false
    positives) exceeds `min_gain`. A backward pass then prunes terms made redundant by later selections, such as
    co-occurring words from a heavily duplicated text.
    """
    sample_weights = matrix.targets - false_positive_cost * (1 - matrix.targets)
    coverage, selected_terms, candidates = (
        np.zeros(len(sample_weights)),
        [],
        list(matrix.columns),
    )

    def compute_gain(term: str) -> float:
        rows, emphasis_scores = matrix.columns[term]
        return round(
            sample_weights[rows]
            @ (
                prominence(coverage[rows] + emphasis_scores)
                - prominence(coverage[rows])
            ),
            6,
        )

    def compute_gain_upper_bound(term: str) -> float:
        rows, _ = matrix.columns[term]
        return matrix.targets[rows] @ (1 - prominence(coverage[rows]))

    while candidates := [
        term
        for term in candidates
        if term not in selected_terms[-1:] and compute_gain_upper_bound(term) > min_gain
    ]:
        if compute_gain(best_term := max(candidates, key=compute_gain)) <= min_gain:
            break
        selected_terms.append(best_term)
        np.add.at(coverage, *matrix.columns[best_term])
    for term in list(selected_terms):
        np.subtract.at(coverage, *matrix.columns[term])
        if compute_gain(term) > min_gain:
            np.add.at(coverage, *matrix.columns[term])
        else:
            selected_terms.remove(term)
    return selected_terms
