"""Builders for small test datasets. All names, values and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from wellpanel.columns import ALL_MEASURES, HISTORY_NAMES, HISTORY_RENAMES

TEXT = pa.string()
DOUBLE = pa.float64()
INT = pa.int32()
BIGINT = pa.int64()

SCHEMAS = {
    "wellbeing_snapshot": {
        "country_name": TEXT,
        "regional_indicator": TEXT,
        **dict.fromkeys(ALL_MEASURES, DOUBLE),
    },
    "wellbeing_history": {
        "country_name": TEXT,
        "year": INT,
        **{HISTORY_NAMES.get(name, name): DOUBLE for name in ALL_MEASURES},
    },
    "csv_lines": {
        "file_id": BIGINT,
        "file_kind": TEXT,
        "line_no": BIGINT,
        "line_text": TEXT,
    },
    "history_revisions": {
        "revision_id": BIGINT,
        "country_name": TEXT,
        "year": INT,
        "change_type": TEXT,
        **dict.fromkeys(HISTORY_RENAMES, DOUBLE),
        "issued_at": pa.timestamp("us"),
        "received_at": pa.timestamp("us"),
        "note": TEXT,
    },
    "country_renames": {"old_name": TEXT, "new_name": TEXT, "since_year": INT},
    "label_rules": {
        "rule_id": BIGINT,
        "rule_set": TEXT,
        "rule_no": INT,
        "rule_label": TEXT,
        "region_contains": TEXT,
        "only_countries": pa.list_(TEXT),
        "except_countries": pa.list_(TEXT),
    },
}

HOT_COUNTRY = "Grand Union"
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "007",
    "Australia",
    "australia ",
    "New Zealand",
    "Lybia",
    "Libya",
    "Egypt",
    "Caféland",
    "Caféland",
    'The "Free", State',
    "back\\slash",
    "Ｚone",
    "\U00010330land",
    "Long" + "ia" * 400,
]
NAMES = [*EDGE_CASE_NAMES, *(f"Land {number}" for number in range(40))]
REGIONS = [
    None,
    "",
    "Western Europe",
    "western europe",
    "Middle East and North Africa",
    "Middle East and North Africa ",
    "Europe and Asia",
    "North America and ANZ",
    "Commonwealth of States",
    "Open Ocean",
]
YEARS = [None, 1998, *range(2012, 2023)]


def write_table(path: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write rows to Parquet using the table's schema, padding short rows with nulls."""
    schema = pa.schema(SCHEMAS[table])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each table as three part files and return the directory. Omitted tables are empty."""
    for table in SCHEMAS:
        path = data_dir / f"{table}.parquet"
        path.mkdir(parents=True)
        for part in range(3):
            write_table(
                path / f"part-{part}.parquet", table, tables.get(table, [])[part::3]
            )
    return str(data_dir)


def load(data_dir: str, table: str) -> pd.DataFrame:
    """Load a table into pandas, renaming its columns to match the panel."""
    return pd.read_parquet(Path(data_dir, f"{table}.parquet")).rename(
        columns=HISTORY_RENAMES
    )


def load_panel(data_dir: str) -> pd.DataFrame:
    snapshot = load(data_dir, "wellbeing_snapshot").assign(year=2021)
    return pd.concat([snapshot, load(data_dir, "wellbeing_history")], ignore_index=True)


def load_profiles(data_dir: str) -> pd.DataFrame:
    """Return the standardised mean of each measure for countries that have all seven."""
    means = (
        load(data_dir, "wellbeing_snapshot")
        .groupby("country_name")[list(ALL_MEASURES)]
        .mean()
    )
    means = means.dropna()
    return (means - means.mean()) / means.std()


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates and skew (one country has a third of rows)."""
    rng = random.Random(seed)
    snapshot = [
        (_random_country_name(rng), rng.choice(REGIONS), *_random_measures(rng))
        for _ in range(150)
    ]
    history = [
        (_random_country_name(rng), rng.choice(YEARS), *_random_measures(rng))
        for _ in range(1200)
    ]
    history += [(name, 2004) for name in NAMES[:6]] + [("Only Once", 2019, 5.0), ()]
    return {
        "wellbeing_snapshot": [
            *snapshot,
            *rng.choices(snapshot, k=20),
            ("Newcomer", None, 6.0),
        ],
        "wellbeing_history": [*history, *rng.choices(history, k=100)],
        "csv_lines": _make_csv_lines(rng),
        "history_revisions": _make_revisions(rng),
        "country_renames": _make_renames(rng),
        "label_rules": _RULES,
    }


def _random_country_name(rng: random.Random) -> str | None:
    return HOT_COUNTRY if rng.random() < 1 / 3 else rng.choice(NAMES)


def _random_measures(rng: random.Random) -> list[float | None]:
    """Generate seven measures in steps of 1/8 for exact sums, with rare decimal-shift outliers."""
    ranges = [(32, 60), (56, 90), (0, 8), (400, 600), (0, 8), (-4, 4), (0, 8)]
    values = [rng.randint(low, high) / 8 for low, high in ranges]
    values[0] = rng.choices([values[0], 0.0, 0.5], weights=[96, 2, 2])[0]
    return [None if rng.random() < 0.1 else value for value in values]


def _make_revisions(rng: random.Random) -> list[tuple]:
    week = timedelta(days=7)
    delays = [
        timedelta(0),
        timedelta(hours=-3),
        week,
        week + timedelta(microseconds=1),
        9 * week,
    ]
    revisions = []
    for revision_id in rng.sample(range(10_000), 500):
        is_hot_key = rng.random() < 1 / 3
        key = (
            (HOT_COUNTRY, 2020)
            if is_hot_key
            else (rng.choice(NAMES), rng.choice(YEARS))
        )
        change_type = "delete" if rng.random() < 0.25 else "upsert"
        score, gdp, _, life_exp, *_ = _random_measures(rng)
        issued_at = datetime(2021, 4, 1) + timedelta(hours=12 * rng.randrange(200))
        received_at = issued_at + rng.choice(delays)
        revisions.append(
            (
                revision_id,
                *key,
                change_type,
                score,
                gdp,
                life_exp,
                issued_at,
                received_at,
            )
        )
    return revisions + rng.choices(revisions, k=100)


def _make_renames(rng: random.Random) -> list[tuple]:
    chain = [f"Step {number}" for number in rng.sample(range(70), 70)]
    cycle = ["Ring A", "Ring B", "Ring C", "Ring A"]
    edges = [
        *pairwise(chain),
        *pairwise(["Way in", *cycle]),
        *((f"District {number}", HOT_COUNTRY) for number in range(60)),
        *((rng.choice(NAMES), rng.choice(NAMES)) for _ in range(30)),
        ("Same", "Same"),
        ("Vanished", None),
        (None, "Appeared"),
    ]
    rows = [(*edge, rng.choice([None, 2010, 2015])) for edge in edges]
    return rows + rng.choices(rows, k=10)


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    snapshot_header = "Country name,Regional indicator,Ladder score,Logged GDP per capita,Healthy life expectancy"
    history_header = "Country name,year,Life Ladder,Log GDP per capita,Healthy life expectancy at birth"
    names = [
        "Alba",
        '"Alba"',
        " Alba ",
        "NA",
        "",
        '""',
        '"A, ""B"""',
        'A"B',
        '"A"B',
        '"Open',
        "群島",
    ]
    numbers = ["5.5", "-2", '"7.25"', "60", "", "NA", '"NA"'] * 6
    numbers += ["NaN", '"6,5"', " 5", "5.", ".5", "1e3", "+1", "٣", "1" + "0" * 18]
    second_col_values = {
        "snapshot": ["East Asia", '"Europe, North"', "", "NA"],
        "history": ["2019", "2020", '"2018"'] * 3 + ["", "NA", "19", "2019/20", "-201"],
    }

    def make_body(kind: str, n_lines: int) -> list[str]:
        def make_line() -> str:
            n_measures = rng.choices([3, 2, 4], weights=[18, 1, 1])[0]
            fields = [
                rng.choice(names),
                rng.choice(second_col_values[kind]),
                *rng.choices(numbers, k=n_measures),
            ]
            return ",".join(fields)

        return [*(make_line() for _ in range(n_lines)), "", ",,,,", " ", history_header]

    header_with_note = f'"Note, ""free""",{history_header}'
    files = [
        ("history", [history_header, *make_body("history", 300)]),
        ("snapshot", [snapshot_header, *make_body("snapshot", 100)]),
        (
            "snapshot",
            [snapshot_header.upper().replace(",", " , "), *make_body("snapshot", 20)],
        ),
        (
            "history",
            [header_with_note, *(f"x,{line}" for line in make_body("history", 20))],
        ),
        ("history", [f"{history_header},ladder_score", *make_body("history", 5)]),
        ("history", [f"{history_header},,", *make_body("history", 5)]),
        ("history", [snapshot_header, *make_body("snapshot", 5)]),
        (
            "snapshot",
            [snapshot_header.replace("Logged ", "Logged  "), *make_body("snapshot", 5)],
        ),
        ("history", [f'"{history_header}', *make_body("history", 5)]),
        ("history", ["", *make_body("history", 5)]),
        ("history", [None, *make_body("history", 5)]),
        ("history", [history_header]),
    ]
    return [
        (file_id, kind, line_no, text)
        for file_id, (kind, lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


_RULES = [
    (9, "current", 1, "Pacific", None, ["Australia", "New Zeeland", None], None),
    (2, "current", 2, "East", "Middle East", None, ["Lybia", None, "Lybia"]),
    (4, "current", 3, "Europe", "Europe", None, []),
    (3, "current", 3, "West", "West", None, None),
    (5, "current", 4, "Hidden", "Western Europe", None, None),
    (6, "proposed", 1, "Nobody", None, [], None),
    (7, "proposed", 2, "No pattern", "E.rope", None, None),
    (8, "proposed", 3, "Has a region", "", None, [HOT_COUNTRY, ""]),
    (
        1,
        "other",
        1,
        "Listed",
        "e",
        ["Land 1", "\U00010330lands", "Far from any name"],
        ["Land 1"],
    ),
    (10, "other", 2, "Everyone", None, None, None),
]
