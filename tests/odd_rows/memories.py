"""Synthetic memory facts and model replies."""

import math
from random import Random

from tests.odd_rows.values import (
    BAD_TIMESTAMPS,
    BLANKS,
    START_TIME,
    TIMESTAMPS,
    to_corrupted_json,
)

MEMORIES = {
    ("ann", "default"): 190,
    ("ann", "analyst"): 99,
    ("bo", "default"): 30,
    ("cy", "default"): 2,
    ("new", "default"): 0,
}
SAME_IN_ANY_CASE = ["Straße", " STRASSE", "ΟΔΟΣ", "οδοσ", "ısı", "ISI"]
CONTENTS = [
    "Likes PYTHON & <tea>",
    "漢字かな한" * 9,
    "Uploaded two big files",
    "file  upload",
    "reuploaded file",
    "long " * 500,
]
CATEGORIES = ["preference"] * 4 + [
    "goal",
    " goal",
    "Goal",
    "knowledge",
    "correction",
    " correction ",
    "",
    None,
]
CONFIDENCES = [
    0.9,
    0.9,
    0.7,
    0.69,
    0.285,
    0.845,
    1.5,
    -1.0,
    -0.0,
    None,
    math.nan,
    math.inf,
]


def _generate_content(random: Random) -> str:
    return random.choice(
        [f"fact {random.randrange(400)} about python" + " etc" * random.randrange(30)]
        * 12
        + SAME_IN_ANY_CASE
        + CONTENTS
    )


def _generate_fact(random: Random, memory_key: tuple[str, str], number: int) -> dict:
    return {
        "fact_id": f"f{number}",
        "user_id": memory_key[0],
        "agent_name": memory_key[1],
        "seq": random.randrange(60),
        "content": random.choice([_generate_content(random)] * 30 + BLANKS),
        "category": random.choice(CATEGORIES),
        "confidence": random.choice(CONFIDENCES),
        "created_at": random.choice(TIMESTAMPS * 3 + BAD_TIMESTAMPS),
        "expected_valid_days": random.choice(
            [None, None, 0, -4, 1, 90, 400, 2**63 - 1]
        ),
        "source_error": random.choice(["a <b>", *BLANKS]),
        "revision": random.randint(1, 3),
    }


def _generate_reply(random: Random, size: int) -> str | None:
    choice = random.choice

    def sample_ids(count: int) -> list[str]:
        return [f"f{random.randrange(size + 1)}" for _ in range(count)]

    def generate_new_fact() -> dict:
        confidence = choice([0.7, 0.9, 1, 3, 0.69, "0.85", "high"])
        valid_days = choice([30, 45.9, 0.5, -2, 5000, "7"])
        return {
            "content": _generate_content(random),
            "category": choice(CATEGORIES),
            "confidence": confidence,
            "expected_valid_days": valid_days,
        }

    merged_fact = {
        "content": choice([" merged ", "merged", " "]),
        "category": "goal",
        "confidence": choice([None, 0.6, 0.8, 2]),
    }
    update = {
        "user": {},
        "history": {},
        "newFacts": [generate_new_fact() for _ in range(random.randrange(7))],
        "factsToRemove": sample_ids(choice([0, 0, 3])),
        "staleFactsToRemove": [{"id": fact_id} for fact_id in sample_ids(8)],
        "staleFactsToExtend": [
            {"id": fact_id, "extend_by_days": choice([0, 0.9, 1, 90.5, 4000, 1e30])}
            for fact_id in sample_ids(8)
        ],
        "factsToConsolidate": [
            {
                "sourceIds": [*sample_ids(choice([1, 2, 2, 2, 3, 9])), ""],
                "consolidated": merged_fact,
            }
            for _ in range(3)
        ]
        * 2,
    }
    template = choice(
        [
            "{}",
            "{}",
            "```json\n{}\n```",
            'Like {{"user": 1}}, or {{ this: {} Done.',
            '{{"outer": {}}}',
        ]
    )
    return choice(
        [template.format(to_corrupted_json(random, update, 0.02))] * 15
        + [None, '{"user": NaN, "history": 1, "newFacts": []}']
    )


def build(random: Random) -> dict[str, list[dict]]:
    facts = [
        _generate_fact(random, memory_key, n)
        for memory_key, size in (MEMORIES | {("idle", "default"): 120}).items()
        for n in range(size)
    ]
    updates = [
        {
            "update_id": n * 7,
            "user_id": user,
            "agent_name": agent,
            "thread_id": "t1",
            "reply": _generate_reply(random, size),
            "created_at": START_TIME,
        }
        for n, ((user, agent), size) in enumerate(
            random.choices(list(MEMORIES.items()), k=45)
        )
    ]
    return {"memory_facts": facts, "memory_updates": updates}
