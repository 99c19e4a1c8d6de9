"""Audits for leaked secrets, risky tool calls, safety stops and prompt injection. Audited content is never executed."""
