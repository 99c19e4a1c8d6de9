"""Reference implementations of chart queries that require JSON parsing or Unicode handling."""

from collections import Counter

import regex

from tests.brute_force.reading import get, group_by, messages, quantile


def latency_box_summary(data):
    def get_group_key(message):
        kind, colon, _ = message.caller.partition(":")
        return message.model, (
            kind if colon and kind in ("subagent", "middleware") else "lead_agent"
        )

    timed_messages = [
        message
        for message in messages(data, "ai")
        if get(message.meta, "latency_ms", int) is not None
    ]
    for key, group in group_by(timed_messages, get_group_key).items():
        latencies = [message.meta["latency_ms"] for message in group]
        yield *key, len(latencies), min(latencies), *(
            quantile(latencies, p) for p in (0.25, 0.5, 0.75)
        ), max(latencies)


def term_frequencies(data):
    for lang, documents in group_by(
        data.documents, lambda document: document.lang
    ).items():
        tokenized_docs = [
            regex.findall(r"\p{L}{3,}", (document.text or "").lower())
            for document in documents
        ]
        term_freq = Counter(term for terms in tokenized_docs for term in terms)
        doc_freq = Counter(term for terms in tokenized_docs for term in set(terms))
        for position, term in enumerate(
            sorted(term_freq, key=lambda term: (-term_freq[term], term))[:100], 1
        ):
            yield lang, term, position, term_freq[term], doc_freq[term]
