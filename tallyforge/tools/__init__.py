"""Audits of agent tool usage: call/result matching, delegation, loops, budgets, outcomes and outputs."""
