"""Synthetic sales tables, documents and web pages."""

import math
from datetime import datetime, timedelta
from random import Random

from tests.odd_rows.values import generate_delimited_string

NOT_NUMBERS = [None, math.nan, math.inf, -math.inf]
TERMS = [
    "Alpha",
    "alpha",
    "ΟΔΟΣ",
    "İzmir",
    "ab",
    "naïve",
    "cafe\u0301s",
    "x1yz",
    "数据库",
    "𐐀𐐁𐐂",
    "don't",
]
HTML = [
    "<p>One &amp;amp; two &lt;b&gt;</p>",
    "<H2 class=x>Head\n ing</H2>",
    "a < b &copy; &#233;&#x1F600;&#38;lt; &#0; &#xD800;&#32;&#10;",
    "<script>var t = '</p><!--';</script>",
    "<!-- <script> -->",
    "<STYLE media=all>p{}</style >",
    "<nav><a href='/'>Home</a></nav>",
    "<navy>kept</navy>",
    '<a title="x<y">link</a>',
    "<ul><li>x<li>y</ul>",
    "wo<b>rd</b>\u00a0z<br/>",
]
FRAMES = [
    "<html><head><TITLE> A &quot;title&quot;\n</TITLE></head>"
    "<body>out<article id=1>{}</article><article>2</article></body>",
    "<title></title><BODY class=a>{}</BODY>after",
    "<title>Open {}",
    "<articles>{}</articles><body>unclosed",
    "<article>{}<script>never closed",
    "{}",
]


def _generate_price(random: Random) -> float | None:
    return random.choice(
        [round(random.uniform(-50, 900), 2)] * 8
        + [100.0] * 4
        + [0.0, -0.0]
        + NOT_NUMBERS
    )


def _generate_timestamp(random: Random, days: int) -> datetime | None:
    timestamp = datetime(1999, 12, 1) + timedelta(
        days=random.randrange(days), hours=random.choice([0, 0, 23])
    )
    return timestamp if random.random() > 0.05 else None


def build(random: Random) -> dict[str, list[dict]]:
    choice = random.choice
    return {
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": choice([*range(60), None]),
                "o_orderstatus": None,
                "o_totalprice": _generate_price(random),
                "o_orderdate": _generate_timestamp(random, 80),
                "o_orderpriority": choice(
                    ["1-URGENT", "1-urgent", "2-HIGH", "2-HIGH ", "3", "4", "", None]
                ),
            }
            for key in range(300)
        ],
        "lineitem": [
            {
                "l_orderkey": key,
                "l_quantity": choice([1.0, 2.0, 1e9 + random.random(), 1e-12]),
                "l_extendedprice": _generate_price(random),
                "l_discount": 0.05 if key == 7 else None,
                "l_tax": choice(NOT_NUMBERS),
            }
            for key in range(400)
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_name": choice([f"C{key}", None]),
                "c_nationkey": choice([0, 1, 9, None]),
            }
            for key in range(50)
        ],
        "nation": [{"n_nationkey": key, "n_name": f"N{key}"} for key in range(2)],
        "events": [
            {
                "event_id": key,
                "ts": _generate_timestamp(random, 20),
                "event_type": choice(["view", "View", "buy", None]),
            }
            for key in range(150)
        ],
        "documents": [
            {
                "doc_id": key,
                "text": generate_delimited_string(random, TERMS, " ", 12),
                "lang": choice(["en", "zh", None]),
            }
            for key in range(40)
        ],
        "pages": [
            {
                "page_id": key,
                "html": (
                    choice(FRAMES).format("".join(random.choices(HTML, k=5)))
                    if key
                    else None
                ),
            }
            for key in range(80)
        ],
    }
