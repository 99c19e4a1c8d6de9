"""Reference implementations of the evaluation statistics queries."""

import re
from collections import Counter, defaultdict
from statistics import fmean, median, stdev

from tests.brute_force.reading import (
    files,
    get,
    group_by,
    read_jsonl_records,
    load,
    quantile,
)


def _number(record, path):
    return get(record, path, int, float)


def eval_benchmark(data):
    documents = {
        (file.folder, file.path): load(file.text) for file in files(data, "eval")
    }
    results = defaultdict(lambda: defaultdict(list))
    for (folder, path), grading in documents.items():
        if not (
            path_match := re.fullmatch(r"eval-\d+/([^/]+)/run-\d+/grading\.json", path)
        ) or not isinstance(grading, dict):
            continue
        seconds = _number(grading, "timing.total_duration_seconds")
        token_count = 0
        if not seconds:
            timing = documents.get(
                (folder, path.removesuffix("grading.json") + "timing.json")
            )
            seconds = _number(timing, "total_duration_seconds")
            token_count = _number(timing, "total_tokens")
        token_count = token_count or _number(grading, "execution_metrics.output_chars")
        for metric, value in {
            "pass_rate": _number(grading, "summary.pass_rate"),
            "time_seconds": seconds,
            "tokens": token_count,
        }.items():
            results[folder, metric][path_match[1]].append(value or 0)
    for (folder, metric), values_by_config in results.items():
        means = [
            *(fmean(values_by_config[config]) for config in sorted(values_by_config)),
            0,
        ]
        for config, values in values_by_config.items():
            std_dev = stdev(values) if len(values) > 1 else 0
            yield folder, config, metric, len(values), fmean(values), std_dev, min(
                values
            ), max(values), means[0] - means[1]


def sandbox_latency_summary(data):
    records = [
        record
        for file in files(data, "bench", "sandbox.jsonl")
        for record in read_jsonl_records(file)
    ]
    samples_by_config = group_by(
        records,
        lambda r: (
            get(r, "provider"),
            get(r, "scenario"),
            get(r, "workload"),
            get(r, "concurrency", int),
        ),
    )
    stats_by_phase = {
        "acquire": [0.5, 0.95, 0.99, None],
        "run": [0.5, 0.95],
        "release": [0.5],
        "total": [0.5, 0.95, 0.99, None],
    }
    for config, samples in samples_by_config.items():
        successes = [sample for sample in samples if sample.get("success") is True]
        metrics = [
            fmean([sample.get("warm_hit") is True for sample in successes] or [0])
        ]
        for phase, probabilities in stats_by_phase.items():
            latencies = [
                _number(sample, f"{phase}_ms") or 0 for sample in successes
            ] or [0]
            metrics += [
                quantile(latencies, p) if p else fmean(latencies) for p in probabilities
            ]
        yield *config, len(samples), len(successes), len(samples) - len(
            successes
        ), *metrics


def checkpoint_mode_comparison(data):
    repetitions_by_config = defaultdict(lambda: defaultdict(dict))
    failures = Counter()
    for file in files(data, "bench"):
        for record in (
            read_jsonl_records(file)
            if re.fullmatch(r"checkpoint-\d+\.jsonl", file.name)
            else []
        ):
            params = (
                get(record, name, int)
                for name in ("snapshot_frequency", "update_count", "payload_bytes")
            )
            config = (get(record, "backend"), get(record, "scenario"), *params)
            if record.get("profiled") is True:
                continue
            if record.get("success") is True:
                repetitions_by_config[config][
                    file.folder, file.path, get(record, "repetition", int)
                ][get(record, "mode")] = record
            else:
                failures[config] += 1
    for config, repetitions in repetitions_by_config.items():
        pairs = [
            (modes["full"], modes["delta"])
            for modes in repetitions.values()
            if {"full", "delta"} <= modes.keys()
        ]
        for metric in ("write_total_ms", "logical_checkpoint_bytes"):
            if measurements := [
                values
                for pair in pairs
                if None not in (values := [_number(run, metric) for run in pair])
            ]:
                full, delta = map(median, zip(*measurements))
                yield *config, metric, len(pairs), failures[config], full, delta, (
                    delta / full if full else None
                )


def trigger_query_rates(data):
    outcomes_by_query = defaultdict(list)
    for file in files(data, "eval", "trigger_trials.jsonl"):
        for trial in read_jsonl_records(file):
            key = (
                file.folder,
                get(trial, "iteration", int),
                get(trial, "query"),
                get(trial, "should_trigger", bool),
            )
            outcomes_by_query[key].append(trial.get("triggered") is True)
    return [
        (
            *key,
            len(outcomes),
            sum(outcomes),
            fmean(outcomes),
            (2 * sum(outcomes) >= len(outcomes)) == key[3],
        )
        for key, outcomes in outcomes_by_query.items()
        if None not in key
    ]


def trigger_eval_scores(data):
    iterations = group_by(trigger_query_rates(data), lambda query: query[:2])
    pass_counts = {
        key: sum(query[-1] for query in queries) for key, queries in iterations.items()
    }
    for key, queries in iterations.items():
        tp, fp = (
            sum(q[5] for q in queries if q[3] is label) for label in (True, False)
        )
        fn, tn = (
            sum(q[4] - q[5] for q in queries if q[3] is label)
            for label in (True, False)
        )
        best_key = min(
            (k for k in pass_counts if k[0] == key[0]),
            key=lambda k: (-pass_counts[k], k),
        )
        scores = (
            tp / (tp + fp) if tp + fp else 1,
            tp / (tp + fn) if tp + fn else 1,
            (tp + tn) / (tp + fp + tn + fn),
        )
        yield *key, len(queries), pass_counts[
            key
        ], tp, fp, tn, fn, *scores, key == best_key
