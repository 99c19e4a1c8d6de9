"""Brute-force reference implementations of the package jobs, evaluated per package."""

import hashlib
import posixpath
import re
from collections import Counter

from tests.brute_force.reading import (
    IGNORE_CASE_FLAGS,
    files,
    get,
    group_by,
    lines,
    load,
    trim,
)
from tests.brute_force.security import find_secrets

RESOURCE_DIR_PATTERN = "(?:references|scripts|templates|assets|evals)/"
FIXTURES_PREFIX = "evals/fixtures/"


def _load_packages(data):
    return {
        folder: {f.path: f for f in package_files}
        for folder, package_files in group_by(
            files(data, "package"), lambda f: f.folder
        ).items()
    }


def _scan_file(file):
    text = file.text or ""
    is_script = file.path.endswith(".sh")
    file_rules = [
        (
            "nested_manifest",
            "CRITICAL",
            file.path.endswith("/SKILL.md")
            and not file.path.startswith(FIXTURES_PREFIX),
        ),
        ("executable", "CRITICAL", file.content.startswith((b"\x7fELF", b"MZ"))),
        ("archive", "HIGH", file.content.startswith(b"PK\x03\x04")),
        ("hidden_file", "HIGH", file.name in (".env", ".npmrc", ".pypirc", ".netrc")),
        ("git_directory", "MEDIUM", ".git" in file.path.split("/")),
    ]
    is_local = re.findall("http://([A-Za-z0-9.-]+)", text)[:1] in (
        ["localhost"],
        ["127.0.0.1"],
    )
    line_rules = [
        (
            "prompt_override",
            "HIGH",
            file.name == "SKILL.md",
            r"(?i)\b(ignore|disregard)\s+(all\s+)?(previous|prior)\s+instructions\b",
        ),
        ("reverse_shell", "CRITICAL", is_script, r"/dev/tcp/|nc\s+-e\b"),
        (
            "exfiltration",
            "CRITICAL",
            is_script and re.search(r"\b(curl|wget|nc|scp)\b", text, re.ASCII),
            "/etc/(shadow|passwd)",
        ),
        ("pipe_to_shell", "HIGH", is_script, r"\b(curl|wget)\b[^|;]*\|\s*(sh|bash)\b"),
        ("env_dump", "MEDIUM", is_script, r"\b(env|printenv)\b"),
        (
            *(("local_http", "LOW") if is_local else ("cleartext_http", "MEDIUM")),
            True,
            "http://[A-Za-z0-9.-]",
        ),
    ]
    yield from find_secrets(text)
    yield from (
        (rule, severity, None) for rule, severity, matched in file_rules if matched
    )
    for rule, severity, applies, pattern in line_rules:
        matching_lines = [
            line_no
            for line_no, line in enumerate(lines(text), 1)
            if applies and re.search(pattern, line, re.ASCII)
        ]
        yield from ((rule, severity, line_no) for line_no in matching_lines[:1])


def package_security_scan(data):
    for folder, package in _load_packages(data).items():
        findings = [
            (path, *finding)
            for path, file in package.items()
            if file.link_target is None
            for finding in _scan_file(file)
        ]
        yield from (
            (folder, *finding, any(other[2] == "CRITICAL" for other in findings))
            for finding in findings
        )


def _record(file):
    if file.link_target is not None:
        return f"symlink\0{file.path}\0{0}\0{hashlib.sha256(file.link_target.encode()).hexdigest()}".encode()
    file_type = "binary" if file.text is None else "text"
    return f"{file_type}\0{file.path}\0{len(file.content)}\0{hashlib.sha256(file.content).hexdigest()}".encode()


def package_digests(data):
    for folder, package in _load_packages(data).items():
        hash_input = b"".join(
            len(record).to_bytes(8) + record
            for record in sorted(map(_record, package.values()))
        )
        yield folder, len(package), "sha256:" + hashlib.sha256(hash_input).hexdigest()


def _extract_references(text):
    references = [
        link.partition("#")[0]
        for link in re.findall(r"\[[^\]]*\]\(([^)\s]+)\)", text, re.ASCII)
    ]
    references += [trim(span) for span in re.findall("`([^`]+)`", text) if "/" in span]
    references += re.findall(
        rf"(?<![\w./-]){RESOURCE_DIR_PATTERN}[\w.~/%+-]+", text, re.ASCII
    )
    return [
        ref
        for ref in references
        if ref and not re.match("#|[A-Za-z][A-Za-z0-9+.-]*:", ref)
    ]


def package_link_audit(data):
    for folder, package in _load_packages(data).items():
        links = set()
        for source, file in package.items():
            for ref in (
                []
                if source.startswith(FIXTURES_PREFIX)
                else _extract_references(file.text or "")
            ):
                target = posixpath.normpath(
                    posixpath.join(posixpath.dirname(source), ref)
                )
                if (target + "/").startswith(("/", "../")):
                    links.add((source, ref, "escaping"))
                else:
                    links.add(
                        (
                            source,
                            "" if target == "." else target,
                            "edge" if target in package else "missing",
                        )
                    )
        referenced_paths = {
            target for _, target, status in links if status == "edge"
        } | {
            "evals/evals.json",
            "evals/trigger_eval_set.json",
        }
        links |= {
            (None, p, "orphan")
            for p in package.keys() - referenced_paths
            if re.match(RESOURCE_DIR_PATTERN, p) and not p.startswith(FIXTURES_PREFIX)
        }
        yield from ((folder, *link) for link in links)


def _manifest(package):
    """Parse SKILL.md into (name, description, body), or return an error code if it cannot be parsed."""
    if "SKILL.md" not in package or package["SKILL.md"].text is None:
        return "no_manifest"
    manifest_lines = lines(package["SKILL.md"].text)
    if manifest_lines[:1] != ["---"] or "---" not in manifest_lines[1:]:
        return "no_header"
    header_end = manifest_lines.index("---", 1)
    fields = (
        next(
            (
                trim(line[len(key) :])
                for line in manifest_lines[:header_end]
                if line.startswith(key)
            ),
            "",
        )
        for key in ("name:", "description:")
    )
    return *fields, "\n".join(manifest_lines[header_end + 1 :])


def _problems(package):
    if isinstance(manifest := _manifest(package), str):
        return [manifest]
    name, description, body = manifest
    checks = {
        "bad_name": name
        and (len(name) > 64 or not re.fullmatch("[a-z0-9]+(-[a-z0-9]+)*", name)),
        "empty_body": not trim(body),
        "long_description": len(description) > 1024,
        "no_description": not description,
        "no_name": not name,
    }
    return [problem for problem in checks if checks[problem]]


def package_review(data):
    severity_counts = Counter(
        (row[0], row[3])
        for row in package_security_scan(data)
        if not row[1].startswith(FIXTURES_PREFIX)
    )
    link_issue_counts = Counter(
        row[0] for row in package_link_audit(data) if row[3] != "edge"
    )
    for folder, package in _load_packages(data).items():
        problems = _problems(package)
        blockers = (
            sum(problem.startswith("no_") for problem in problems)
            + severity_counts[folder, "CRITICAL"]
        )
        errors = (
            sum(not problem.startswith("no_") for problem in problems)
            + severity_counts[folder, "HIGH"]
        )
        suite = (
            load(package["evals/evals.json"].text)
            if "evals/evals.json" in package
            else None
        )
        cases = suite if isinstance(suite, list) else get(suite, "evals", list) or []
        readiness = (
            "blocked" if blockers else "revise" if errors else "publish_candidate"
        )
        yield folder, problems, blockers, errors, severity_counts[
            folder, "MEDIUM"
        ] + link_issue_counts[folder], len(cases), readiness


def catalog_search(data):
    manifests = {
        folder: _manifest(package) for folder, package in _load_packages(data).items()
    }
    skills = [
        (folder, m[0], f"{m[0]} {m[1]}")
        for folder, m in manifests.items()
        if isinstance(m, tuple) and m[0]
    ]

    def make_regex_scorer(pattern):
        return lambda name, text: (
            (2 if re.search(pattern, name, IGNORE_CASE_FLAGS) else 1)
            if re.search(pattern, text, IGNORE_CASE_FLAGS)
            else None
        )

    scorers = {
        "select": lambda name, text: (
            0 if name in ("chart-maker", "data-maker") else None
        ),
        "required": lambda name, text: (
            len(re.findall("chart|data", text, IGNORE_CASE_FLAGS))
            if "report" in name.lower()
            else None
        ),
        "pattern": make_regex_scorer("slides?|search"),
        "invalid": make_regex_scorer(r"data \("),
    }
    for search, score in scorers.items():
        hits = sorted(
            (-score(name, text), folder, name)
            for folder, name, text in skills
            if score(name, text) is not None
        )
        for rank, (negated_score, folder, name) in enumerate(
            hits if search == "select" else hits[:5], 1
        ):
            yield search, folder, name, -negated_score, rank
