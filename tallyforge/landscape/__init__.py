"""Patent landscape analysis: retrieval, cleaning, trends, key players, networks and topics."""
