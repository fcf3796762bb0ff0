"""Random test records drawn from low-cardinality values to force ties, nulls and key collisions.

All names and the deliberately malformed strings are synthetic.
"""

import random
import unicodedata
from datetime import date, datetime, time, timedelta

from seasonstats.sources.schemas import BATTER_ROSTER, RAW_TABLES, RawTable

ROW_COUNTS = {
    "batter_daily": 1500,
    "pitcher_daily": 900,
    "versus": 300,
    "team_yearly": 120,
}
DEFAULT_ROW_COUNT = 250
NON_NULL_COLUMNS = {
    "player_id",
    "pitcher_id",
    "batter_id",
    "season",
    "sheet",
    "side",
    "team_name",
}


def to_nfd(text: str) -> str:
    return unicodedata.normalize("NFD", text)


PLAYERS = [
    -4,
    0,
    7,
    12,
    123,
    61234,
    99999,
    2**32 + 5,
    2**53 + 1,
    10**17,
    *range(300, 306),
]
NAMES = [
    *("Élan Vor", to_nfd("Élan Vor"), " ÉLAN VOR "),
    *("솔뫼", to_nfd("솔뫼"), "", " ", "x" * 300),
]
CLUBS = ["Owls", "owls", "Owls ", "수달", "A_2024", ""]
DAYS = [
    *(
        date(2025, 4, 1) + timedelta(days)
        for days in (0, 1, 2, 3, 5, 8, 13, 23, 29, 30, 41, 90)
    ),
    *(date(2024, 12, 31), date(2025, 1, 1), date(2024, 2, 29), date(2024, 11, 2)),
    *(date(2022, 12, 31), date(2019, 12, 31), date(1969, 12, 30)),
]
VALUES_BY_COLUMN = {
    **dict.fromkeys(["player_id", "pitcher_id", "batter_id"], PLAYERS + [99999] * 6),
    **dict.fromkeys(["player_name", "pitcher", "batter"], NAMES),
    **dict.fromkeys(
        ["team", "opponent", "pitcher_team", "batter_team"], [*CLUBS, "Unknown"]
    ),
    "team_name": CLUBS,
    "league": ["East", "East", "West"],
    "season": [2019, 2022, 2023, 2024, 2025, 2025],
    "game_date": DAYS,
    "sheet": [
        "basic_1",
        "basic_1",
        "basic_2",
        "basic_2",
        "detail",
        "detail_1",
        "Detail",
    ],
    "side": ["batter", "batter", "pitcher", "pitcher", "fielder", "runner", "Batter"],
    "category": [
        *("0-0", "3-2", "7-9회", "1회", "연장", "2아웃 좌투수", "1아웃"),
        *("좌타자", "우타자", "1번 우타자", "4번", "만루"),
        *(" 좌타자", to_nfd("9회"), "3–2", ""),
    ],
    # The last two sort differently by code point and by UTF-16 code unit.
    "pos": ["포수", "투수", "", "Ａ", "\U0001f9e4"],
    "res": ["승", "패", "세", "홀", "무", "", " 승", to_nfd("승")],
    "throwing": ["우투", "좌투", ""],
    "hitting": ["우타", "좌타", "양타"],
    "note": ["", "rain delay", "\U0001f327 " * 40],
    "ip": [
        0.0,
        1 / 3,
        2 / 3,
        1.0,
        0.5,
        5.1,
        5.2,
        5.6666,
        7 + 1 / 3,
        9.0,
        0.0005,
        -1 / 3,
        -5.1,
    ],
    "season_avg": [0.0, 0.25, 0.333, 0.3335, 0.5, 0.667, 1.0, -0.1],
    "season_era": [0.0, 2.25, 3.0, 4.5, 54.0, -1.0],
    "team_g": [0, 1, 3, 10, 30, 144],
    "pa": [0, 1, 4, 5, 12, 40, -2],
    "ab": [0, 1, 3, 4, 10, 20, -1],
    "source_file": [
        "a/2025.parquet",
        "a/2024_r20250301.parquet",
        "b/61234.parquet",
        "b/007",
        "c",
    ],
}
COUNTS = [0, 0, 0, 1, 1, 2, 3, 5, -1]
ROSTER_LINES = [
    *(
        "123,A",
        ' 12 ,"B, Jr."',
        '"99999",C',
        '" 300",D',
        "007",
        "123,again",
        "",
        " ",
        ",E",
        '"",F',
    ),
    *(
        '"',
        '""301""',
        "#302,G",
        "-4",
        "1.0",
        "١٢",
        "303\n",
        "\t304",
        "9" * 19,
        str(10**17),
    ),
]


def _random_value(column: str, rng: random.Random):
    if (
        column not in NON_NULL_COLUMNS
        and column != "source_file"
        and rng.random() < 0.12
    ):
        return None
    return rng.choice(VALUES_BY_COLUMN.get(column, COUNTS))


def _generate_records(table: RawTable, rng: random.Random) -> list[dict]:
    rows = []
    for row_index in range(ROW_COUNTS.get(table.name, DEFAULT_ROW_COUNT)):
        row = {column: _random_value(column, rng) for column in table.columns}
        game_date = row.get("game_date") or date(2025, 6, 20)
        load_delay = timedelta(
            rng.choice([-1, 0, 0, 1, 7, 8, 14, 15, 30, 31, 400]), 0, row_index
        )
        played_at = datetime.combine(game_date, time(rng.choice([0, 23])))
        rows.append(row | {"loaded_at": played_at + load_delay})
    rows += rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_roster(rng: random.Random) -> list[dict]:
    return [
        {"source_file": file, "line_no": line_no, "line_text": text}
        for file in ("roster/b.csv", "roster/B.csv")
        for line_no, text in enumerate(
            ["305,header", *rng.sample(ROSTER_LINES, 16)], start=1
        )
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        table.name: (
            _generate_roster(rng)
            if table is BATTER_ROSTER
            else _generate_records(table, rng)
        )
        for table in RAW_TABLES
    }
