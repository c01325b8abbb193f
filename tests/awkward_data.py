"""A small synthetic test dataset covering the edge cases and dirty data that the schemas allow."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_input

NAN, INF = float("nan"), float("inf")
USER_IDS = [None, -(2**63), 2**63 - 1, -4, *range(24), *[3] * 12]
PRODUCT_IDS = [None, -7, 2**62, *range(40, 75), *[40] * 18]
RATING_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -1.0,
    0.49,
    10.0,
    *[half / 2 for half in range(1, 11)] * 4,
]
PRODUCT_NAMES = [None, "", "Lamp", "Lamp ", "lamp", '"Tent, large"', "Größe\t2"]
MALFORMED_LINES = [
    "",
    "\r",
    "1,2",
    "x,1,3",
    "1,2.0,3",
    "1,2,inf",
    "1;2;3",
    "id,name\r",
    "u,p,r",
]


def write_edge_case_data(folder: Path, seed: int) -> None:
    """Write every input table, with nulls, duplicates, extreme IDs and a hot user and product."""
    rng = Random(seed)

    def make_rating() -> tuple:
        return rng.choice(USER_IDS), rng.choice(PRODUCT_IDS), rng.choice(RATING_VALUES)

    def make_timestamp() -> datetime | None:
        hours = 12 * rng.randrange(-200, 60)
        return (
            datetime(2024, 7, 1) + timedelta(hours=hours)
            if rng.random() > 0.05
            else None
        )

    def make_rating_log(count: int) -> list[tuple]:
        rows = [
            (seq, *make_rating(), make_timestamp())
            for seq in rng.sample(range(-9_000, 9_000), count)
        ]
        return rows + rng.choices(rows, k=count // 10) + rows[:1] * (count // 2)

    def make_vector() -> list | None:
        valid = [rng.randrange(-3, 4) / 2 for _ in range(15)]
        edge_cases = [
            None,
            [],
            valid[1:],
            [*valid, 1.0],
            [None, *valid[1:]],
            [NAN] * 15,
            [0.0] * 15,
        ]
        return rng.choice([*edge_cases, *[[1.0] * 15] * 5, *[valid] * 20])

    def make_numbered_lines(first_line: str, lines: list[str]) -> list[tuple]:
        shuffled = rng.sample(
            lines + MALFORMED_LINES, len(lines) + len(MALFORMED_LINES)
        )
        rows = [
            (7 * index - 50, line) for index, line in enumerate([first_line, *shuffled])
        ]
        return rng.sample(rows, len(rows))

    def to_csv_line(fields) -> str:
        return ",".join(map(str, fields)) + rng.choice(["", "\r"])

    def make_product() -> tuple:
        return rng.choice([*PRODUCT_IDS, 900, 901]), rng.choice(PRODUCT_NAMES)

    matrix_lines = [
        to_csv_line(rng.choices([0.0] * 150 + RATING_VALUES, k=20)) for _ in range(40)
    ]
    tables = {
        "ratings": make_rating_log(2_500),
        "new_ratings": [*make_rating_log(60), (10_000, 78, 40, 4.0, None)],
        "holdout_ratings": [make_rating() for _ in range(300)]
        + [(77, 40, 4.0), (3, 77, 4.0)] * 2,
        "score_requests": [
            *make_rating_log(200),
            (10_000, 77, 77, 3.0, make_timestamp()),
        ],
        "products": [(seq, *make_product()) for seq in range(60)],
        "user_factors": [(user_id, make_vector()) for user_id in {*USER_IDS[1:], 77}],
        "product_factors": [
            (product_id, make_vector()) for product_id in {*PRODUCT_IDS[1:], 77}
        ],
        "rating_lines": make_numbered_lines(
            "u,p,r", [to_csv_line(make_rating()) for _ in range(2_500)]
        ),
        "product_lines": make_numbered_lines(
            "id,name\r", [to_csv_line(make_product()) for _ in range(40)]
        ),
        "panel_lines": make_numbered_lines(
            "1,40,3", [to_csv_line(make_rating()) for _ in range(500)]
        ),
        "matrix_lines": make_numbered_lines(to_csv_line([0.0] * 20), matrix_lines),
    }
    for name, rows in tables.items():
        write_input(folder, name, rows)
