"""Synthetic edge-case values shared by several test tables."""

import json
from datetime import UTC, datetime
from random import Random

START_TIME = datetime(2026, 3, 18, 16, tzinfo=UTC)

WRONG_TYPES = [None, 1, 1.5, True, "1", "", [], [1], {}, {"a": None}]
BLANKS = [None, "", " ", "\t\r\n"]
BAD_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-3-9",
    " 2024-03-09",
    "2024-03/09",
    "２０２４-03-09",
    "2024-03-09\n",
    "2024-03-09 25:00:00",
]
TIMESTAMPS = [
    "2026-01-01T00:00:00Z",
    "2025-12-31T23:59:59.999999Z",
    "2026-01-01T07:00:00+08:00",
    "2025-06-30T12:00:00.5",
    "2026-03-31T10:00:00.123456789-03:30",
    "2027-01-01T00:00:00",
    "1999-01-01T00:00:00Z",
    "1750000000",
    "1750000000.25",
]
BAD_TIMESTAMPS = [
    None,
    "",
    "2026-02-31T08:00:00Z",
    "2026-01-01",
    "2026-01-01 00:00:00",
    "175000000",
    "soon",
]


def generate_date(random: Random) -> str | None:
    if random.random() < 0.15:
        return random.choice(BAD_DATES + BLANKS)
    year = random.choice(
        [
            1999,
            2000,
            2005,
            2009,
            2010,
            2017,
            2018,
            2020,
            2021,
            2022,
            2023,
            2023,
            2024,
            2026,
            2027,
        ]
    )
    month, day = random.choice([(1, 1), (3, 31), (4, 1), (12, 31)])
    date_format = random.choice(
        [
            "{}-{}-{}",
            "{}{}{}",
            "{}/{}/{}",
            "{}.{}.{}",
            "{}年{}月{}日",
            "{}-{}-{} 23:59:59",
        ]
    )
    return date_format.format(year, f"{month:02d}", f"{day:02d}")


def generate_delimited_string(
    random: Random, values: list[str], delimiter: str, max_items: int = 3
) -> str | None:
    items = random.choices([*values, "", " "], k=random.randint(0, max_items))
    return (
        random.choice([delimiter, f" {delimiter}\t"]).join(items)
        if random.random() > 0.05
        else None
    )


def corrupt_value(random: Random, value: object, rate: float = 0.04) -> object:
    """Recursively corrupt a JSON value by randomly dropping fields, substituting wrong types and reordering keys."""
    if random.random() < rate:
        return random.choice(WRONG_TYPES)
    if isinstance(value, dict):
        keys = [
            key
            for key in random.sample(list(value), len(value))
            if random.random() > rate / 2
        ]
        return {key: corrupt_value(random, value[key], rate) for key in keys}
    return (
        [corrupt_value(random, item, rate) for item in value]
        if isinstance(value, list)
        else value
    )


def to_corrupted_json(random: Random, value: object, rate: float = 0.04) -> str:
    """Serialize the output of `corrupt_value`, occasionally truncating it or adding whitespace or trailing data."""
    text = json.dumps(
        corrupt_value(random, value, rate), ensure_ascii=random.random() < 0.3
    )
    return (
        random.choice([text[:-1], text + "}", text + " trailing", f" {text}\n"])
        if random.random() < rate
        else text
    )
