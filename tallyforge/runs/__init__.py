"""Analytics over agent run event logs: messages, token usage, cost, feedback and retention."""
