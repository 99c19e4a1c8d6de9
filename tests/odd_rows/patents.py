"""Synthetic patents, portfolios and entity aliases."""

from itertools import pairwise
from random import Random

from tests.odd_rows.values import BLANKS, generate_delimited_string, generate_date

NAMES = [
    "Acme Ltd",
    "ACME LTD",
    "Birch Inc",
    "Zinc Works",
    "华星有限公司",
    "北岭大学",
    "Tern Institute",
    "Élan",
    "甲",
    "x",
    "😀 Ltd",
    "ｚ Inc",
]
CODES = [
    "G06F16/00",
    "G06F3/01",
    "D01F9/12",
    "C08J5/24",
    "B29C70/00",
    "H01M4/02",
    "A61K9/00",
    "g06f1/00",
    "G06",
    "Z99X1/00",
]
CODES += ["H04L9/001234", "E04B1/0", "F16B2/00", "C01B32/05", " B65D1/00"]
WORDS = [
    "Fibre",
    "precursor",
    "纤维",
    "prepreg",
    "implant",
    "电池",
    "LOWER COST",
    "提高强度",
    "longer life",
    "less",
    "energy",
    "the",
    "a",
]
NUMBERS = [
    *map(str, range(12)),
    "007",
    "+5",
    "-3",
    "5000",
    "9000",
    "2147483647",
    "2147483648",
    "3.5",
    " 12",
    "١٢",
    "7\n",
    "",
    None,
]
COUNTERS = (
    "cited refs claims family applicant_cnt inventor_cnt license_cnt transfer_cnt"
)
COUNTERS += " pledge_cnt lawsuit_cnt reexam_cnt invalid_cnt"


def _generate_filing(random: Random) -> dict:
    numeric_columns = (
        "cited_count",
        "family_count",
        "claims_num",
        "patent_value_score",
        "maintained_years",
    )
    return {column: random.choice(NUMBERS) for column in numeric_columns} | {
        "application_num": f"A{random.randrange(330)}",
        "application_date": generate_date(random),
        "priority_date": generate_date(random),
        "ipc_main": random.choice(CODES + BLANKS),
        "ipc_codes": generate_delimited_string(random, CODES, ";", 4),
        "applicants_normal_stat": generate_delimited_string(random, NAMES, ","),
        "inventors": generate_delimited_string(
            random, ["Ann Lo", "ANN LO", "Bo Ek", "李四"], ";"
        ),
        "country_name_stat_ch": random.choice(
            ["中国"] * 6
            + [" 中国", "美国", "日本", "德国", "韩国", "CN", "China", "法国", *BLANKS]
        ),
        "province": random.choice(["岚省", "岚省", " 岚省", "泽省", *BLANKS]),
        "city": random.choice(["晏市", "晏市 ", "岳市", *BLANKS]),
        "family_id": random.choice(
            [f"F{random.randrange(90)}"] * 8 + ["A1", " F1", *BLANKS]
        ),
        "patent_type": random.choice(["发明", "发明", "实用新型", " 发明", None]),
        "legal_status": random.choice(["有效", "审查中", "失效", None]),
        "title": generate_delimited_string(random, WORDS, " ", 2),
        "abstract": generate_delimited_string(random, WORDS, " ", 5),
    }


def _generate_holding(random: Random) -> dict:
    companies = NAMES + [f"Firm {random.randrange(60)}" for _ in range(12)]
    return {
        column: random.choice([None, 0, 0, 0, 1, 2, 9, -1])
        for column in COUNTERS.split()
    } | {
        "dataset": random.choice(["bank", "007", "a/b=c", ""]),
        "applicants": generate_delimited_string(random, companies, ";"),
        "patentees": generate_delimited_string(random, companies, ";", 2),
        "ipc_codes": generate_delimited_string(random, [*CODES, "Q00Q1/00"], ";"),
        "strategic": generate_delimited_string(random, ["新材料", "IT"], ";"),
        "apply_date": generate_date(random),
        "patent_type": random.choice(["发明", "实用新型", "", None]),
        "status": random.choice(["有效", "审查中", "失效", None]),
        "ent_type": random.choice(["高新技术企业", "民营", "", None]),
        "tech_ent": random.choice(["1", "0", "", None]),
        "ent_scale": random.choice(["大型", "中型", "小型", "", None]),
        "listed": random.choice(["上市", "未上市", "", "", None]),
        "digital": random.choice([" ", "", "", None]),
        "green": random.choice(["是", "", "", None]),
    }


def build(random: Random) -> dict[str, list[dict]]:
    corpus = [_generate_filing(random) for _ in range(400)]
    corpus += corpus[:20] + [
        row | {"cited_count": None, "title": "Other"} for row in corpus[20:40]
    ]
    consortium = [f"Member {number}" for number in range(70)]
    corpus.append(
        _generate_filing(random) | {"applicants_normal_stat": ",".join(consortium)}
    )
    corpus.append(
        {
            "application_num": "bare",
            "application_date": "2020-01-01",
            "ipc_main": "Q00Q",
            "applicants_normal_stat": "Solo",
        }
    )
    holdings = [_generate_holding(random) for _ in range(300)]
    holdings += [*holdings[:20], {"dataset": "unranked", "applicants": "No Codes"}]
    holdings.append(
        _generate_holding(random)
        | {"applicants": ";".join(consortium), "patentees": "Member 3;Buyer"}
    )
    alias_chain = ["acme ltd", *(f"Holding {level}" for level in range(11))]
    edges = [
        *pairwise(alias_chain),
        ("Birch Inc", "Ring A"),
        ("ring a", "Ring B"),
        ("Ring B ", "ring c"),
        ("Ring C", "Ring A"),
    ]
    edges += [
        ("ÉLAN", "Zed"),
        ("élan", "Holding 9"),
        ("甲", "甲"),
        ("x", " "),
        (None, "Zed"),
        ("Zinc Works", "北岭大学"),
    ]
    aliases = [
        {"alias_name": name, "parent_name": parent} for name, parent in edges * 2
    ]
    labels = [
        {
            "label_id": label_id,
            "study": random.choice(["fibre", "battery", "moulding", "Resin", None]),
            "application_num": random.choice(
                [f"A{random.randrange(360)}"] * 9 + [None]
            ),
            "relevant": random.choice([True, False, None]),
        }
        for label_id in range(900)
    ]
    tables = {"patent_corpus": corpus, "patent_portfolios": holdings}
    return tables | {"entity_aliases": aliases, "relevance_labels": labels}
