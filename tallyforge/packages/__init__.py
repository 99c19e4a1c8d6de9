"""Skill packages: manifests, security scans, links, digests and reviews. Package contents are only read, never run."""
