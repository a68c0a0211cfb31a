"""Small synthetic input tables with deliberately malformed and edge-case values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from clickledger.sources.file_formats import FEED_TABLE_NAMES, FILE_FORMATS, FileFormat
from tests.inputs import crm_row, direct_row, file_row, ga_row

DAYS = [str(date(2021, 3, 1) + timedelta(days=n)) for n in range(-3, 20)] + [
    "2021-03-17"
] * 3
EDGE_CASE_DAYS = [
    *(
        "2020-02-28",
        "2020-02-29",
        "2020-03-01",
        "2020-3-1",
        "2020-12-31",
        "2021-1-1",
        "2021-3-17",
    ),
    *(
        "2021-03-17 00:00:00",
        "2021 00:00:00-03-16",
        " 00:00:002021-03-15",
        "2021-03-17 10:00:00",
    ),
    *("0021-03-17", "1582-10-10", "9999-12-31"),
    *(
        "2021-02-29",
        "17.03.2021",
        " 2021-03-17",
        "2021-03-17\n",
        "0000-01-01",
        "Всего",
        "",
        None,
    ),
]
CAMPAIGNS = [
    "yd_north_card_search_hot_1",
    "YD_south_loan_net_cold_2",
    "gg_east_card_net_hot_3",
]
EDGE_CASE_CAMPAIGNS = [
    *(
        "yd_north_crd_search_hot_1",
        "yd_nrth_crd_search_hot_1",
        "yd_north_card_search_hot_4",
    ),
    *(
        "yd_north_card_search_hot_1 ",
        "gg_east_card_net_hot_3-Flayt",
        "a-fl-flaytayt",
        "r-flaytko",
    ),
    *("yd_workout_5", "yd_RKO_6", "yd_РКО_stream_7", "yd_west_AntiKoronavirus_8"),
    *("yd___", "a", "b"),
    *(
        'say "hi"; bye',
        '"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#1 <b>&",
        " 5₽ 🌱 ",
        " 5₽ 🌲 ",
    ),
    *("x" * 300 + "9", "x" * 299 + "9", "NULL", "", None),
]
DIMENSIONS = {
    "device": (["mobile", "MOBILE"], ["Desktop", "0", "", None]),
    "traffic_source": (
        ["yandex", "google"],
        ["Yandex", "yandex+google", "рассылка", "", None],
    ),
    "placement": (["поиск"], ["сеть", "", None]),
    "product": (
        ["Карта", "Кредит", "НД"],
        ["нд", "НД ", "Брендовые", "Фонды", "0", "", None],
    ),
}
EDGE_CASE_AMOUNTS = [
    "0",
    "0.004",
    "0.009999",
    "-0.3",
    "-10.909",
    "0.757575",
    "99999999999.999999",
    None,
]
EDGE_CASE_CELLS = [
    *("", "NA", '"null"', "3.0", "2.5", "--", "1,5", " 7", "1e3", "0.1234567"),
    *('"open', "a;b"),
]

RULES = [
    (10, "label", "CARD", "Карты"),
    (20, "label", "card", "Пластик"),
    (30, "block", "rko", None),
    (5, "label", "rko", "Счёт"),
    (40, "label", "🌱", "Сезонные"),
    (50, "label", ".*", "Прочее"),
    (60, "block", "\nl", None),
    (70, "label", "", "Прочее"),
    (80, "label", None, "Прочее"),
    (90, "label", "loan", None),
    (100, "Block", "loan", None),
    (110, None, "loan", "Прочее"),
]


def generate_edge_case_tables(seed: int = 7, size: int = 600) -> dict[str, list[dict]]:
    """Generate rows for every input table, including duplicate rows and keys."""
    rng = random.Random(seed)

    def sample_value(
        typical: list, edge_cases: list, edge_case_rate: float = 0.25
    ) -> object:
        return rng.choice(edge_cases if rng.random() < edge_case_rate else typical)

    def random_load_time() -> datetime:
        return datetime(2021, 3, 1, 9) + timedelta(
            hours=rng.randrange(0, 17 * 24 + 1, 3)
        )

    def random_keys() -> dict:
        return {
            "stat_date": sample_value(DAYS, EDGE_CASE_DAYS),
            "campaign": sample_value(CAMPAIGNS, EDGE_CASE_CAMPAIGNS, 0.4),
            **{
                name: sample_value(*values, 0.15) for name, values in DIMENSIONS.items()
            },
            "loaded_at": random_load_time(),
        }

    def random_amount() -> str | None:
        return sample_value([f"{rng.expovariate(1 / 200):.6f}"], EDGE_CASE_AMOUNTS, 0.1)

    def random_count(limit: int) -> int | None:
        return sample_value([rng.randrange(limit)], [0, -1, None], 0.15)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        reloaded = [
            row | {"loaded_at": random_load_time()}
            for row in rng.sample(rows, size // 10)
        ]
        return rows + reloaded + rng.sample(rows, size // 20)

    mediums = ["google / cpc_video", "Google / CPC", "google / organic", None]
    direct = [
        direct_row(random_amount(), click_count=random_count(40), **random_keys())
        for _ in range(size)
    ]
    ga = [
        ga_row(random_amount(), click_count=random_count(40), **random_keys())
        | {"source_medium": sample_value(["google / cpc"], mediums)}
        for _ in range(size)
    ]
    crm = [
        crm_row(
            random_amount(),
            goal_count=random_count(4),
            transaction_count=random_count(2),
            **random_keys(),
        )
        for _ in range(size)
    ]
    direct += [
        direct_row(campaign="dry", stat_date=day, click_count=99) for day in DAYS[:9]
    ]
    crm += [crm_row(campaign="dry", stat_date=DAYS[1], goal_count=9)]
    restatements = [
        sample_value(direct[:60], [direct_row(**random_keys())])
        | {"restatement_id": restatement_id, "click_count": random_count(40)}
        | {"loaded_at": sample_value([random_load_time()], [datetime(2021, 3, 18, 9)])}
        | {"withdrawn": rng.choice([True, False, False, None])}
        for restatement_id in rng.sample(range(1000), size // 4)
    ]
    return {
        "direct": add_duplicates(direct),
        "ga": add_duplicates(ga),
        "crm": add_duplicates(crm),
        "restatements": restatements + restatements[:10],
        "files": _files(rng, (direct, ga, crm)),
        "rules": [
            dict(zip(("rule_id", "rule_kind", "term", "product"), rule))
            for rule in RULES
        ],
    }


def _files(rng: random.Random, rows_by_feed: tuple[list[dict], ...]) -> list[dict]:
    contents = [
        (
            file_format.feed.name,
            _file_content(rng, file_format, rows[start : start + 40]),
        )
        for file_format, rows in zip(FILE_FORMATS, rows_by_feed, strict=True)
        for start in range(0, len(rows), 40)
    ]
    contents += [
        ("direct", b""),
        ("ga", b"\xef\xbb\xbf\r\n"),
        ("crm", b'"Date;goal\n1;2'),
    ]
    contents += [
        ("Direct", contents[0][1]),
        ("direct", contents[0][1] + b"\n\x98;\x98"),
    ]
    files = [
        file_row(file_id, *file) for file_id, file in enumerate(contents, start=100)
    ]
    redelivered = [
        file | {"file_id": file_id}
        for file_id, file in enumerate(rng.choices(files, k=8))
    ]
    name_collision = files[1] | {"file_id": 99, "file_name": files[0]["file_name"]}
    return [*files, *redelivered, name_collision]


def _file_content(
    rng: random.Random, file_format: FileFormat, rows: list[dict]
) -> bytes:
    columns = rng.sample(
        list(file_format.headers), len(file_format.headers) - (rng.random() < 0.15)
    )
    always_quote = rng.random() < 0.3

    def format_cell(value: str | int | Decimal | None) -> str:
        text = "" if value is None else str(value)
        needs_quotes = always_quote or ";" in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def format_line(row: dict) -> str:
        cells = [format_cell(row[FEED_TABLE_NAMES.get(name, name)]) for name in columns]
        if rng.random() < 0.25:
            cells[rng.randrange(len(cells))] = rng.choice(EDGE_CASE_CELLS)
        return ";".join([*cells, "note"])

    header = ";".join(
        [*(format_cell(file_format.headers[name]) for name in columns), "Note"]
    )
    lines = ["", header, *map(format_line, rows), "", header][rng.randrange(2) :]
    return (
        rng.choice(["\n", "\r\n"])
        .join(lines)
        .encode(file_format.encoding, errors="replace")
    )
