"""Conversation search, history, export, structure analysis and state replay."""
