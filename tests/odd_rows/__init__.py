"""Small, seeded test tables made up mostly of edge cases. All names, messages, addresses and secrets are synthetic."""

from random import Random

from tests.odd_rows import events, files, memories, patents, sales


def build_tables(seed: int) -> dict[str, list[dict]]:
    tables = {}
    for module in (patents, sales, events, memories, files):
        tables |= module.build(Random(seed))
    for rows in tables.values():
        Random(seed).shuffle(rows)
    return tables
