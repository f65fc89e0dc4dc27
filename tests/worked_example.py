"""Two small CSV fixtures and their expected results. All values are synthetic."""

from __future__ import annotations

from pathlib import Path

SNAPSHOT_CSV = """\
Country name,Regional indicator,Ladder score,Logged GDP per capita,Healthy life expectancy,Extra
Finland,Western Europe,7.75,10.75,72.0,1
Denmark,Western Europe,7.5,11.0,72.5,2
Israel,Middle East and North Africa,7.25,10.5,73.5,3
New Zealand,North America and ANZ,7.0,10.5,73.0,4
Australia,North America and ANZ,7.0,10.75,74.0,5
Costa Rica,Latin America and Caribbean,6.875,10.0,71.5,6
Canada,North America and ANZ,6.75,10.75,73.5,7
Singapore,Southeast Asia,6.5,11.5,77.0,8
Uzbekistan,Commonwealth of Independent States,6.25,8.75,65.0,9
Mauritius,Sub-Saharan Africa,6.0,10.0,66.5,10
Libya,Middle East and North Africa,5.5,9.5,62.5,11
Morocco,Middle East and North Africa,5.0,9.0,66.0,12
Atlantis,Open Ocean,4.0,,,13
"""

HISTORY_CSV = """\
Country name,year,Life Ladder,Log GDP per capita,Healthy life expectancy at birth
Denmark,2016,7.75,10.75,71.0
Finland,2016,7.5,10.5,71.0
Israel,2016,7.0,10.25,99.0
Denmark,2017,7.5,10.75,71.5
Finland,2017,7.5,10.5,71.25
Singapore,2017,6.25,11.25,75.25
Denmark,2018,7.75,10.75,72.0
Finland,2018,7.5,10.75,71.5
Singapore,2018,6.25,11.25,
Finland,2019,7.75,10.75,71.75
Singapore,2019,6.5,11.5,75.75
Finland,2020,7.75,10.75,72.0
Denmark,2020,7.5,11.0,72.25
Israel,2020,7.5,10.5,73.0
Ireland,2020,7.0,11.25,72.5
Morocco,2020,5.0,,66.0
Canada,2020,,10.5,73.25
"""

_GDP_CHANGE = (10.25 - 10.8) / 10.8 * 100

EXPECTED_ANSWERS = {
    "Ejercicio1": [("Finland", 7.75)],
    "Ejercicio2": [
        ("Africa", "Mauritius", 6.0, "Sub-Saharan Africa", 1),
        ("America", "Costa Rica", 6.875, "Latin America and Caribbean", 1),
        ("Asia", "Israel", 7.25, "Middle East and North Africa", 1),
        ("Europe", "Finland", 7.75, "Western Europe", 1),
        ("Oceania", "Australia", 7.0, "North America and ANZ", 1),
        ("Oceania", "New Zealand", 7.0, "North America and ANZ", 1),
        ("Unknown", "Uzbekistan", 6.25, "Commonwealth of Independent States", 1),
        ("Not classified", "Atlantis", 4.0, "Open Ocean", 1),
    ],
    "Ejercicio3": [("Finland", 4)],
    "Ejercicio4": [("Ireland", 2020, 7.0, 11.25, 72.5, 4)],
    "Ejercicio5": [(10.8, 10.25, _GDP_CHANGE, "decrease")],
    "Ejercicio6_1": [("Singapore", 76.0, 4)],
    "Ejercicio6_2": [("Singapore", 2019, 75.75)],
}

EXPECTED_MAIN_FIGURES = [
    ("Ejercicio1", None, "Finland", 7.75),
    *(("Ejercicio2", *leader[:3]) for leader in EXPECTED_ANSWERS["Ejercicio2"]),
    ("Ejercicio3", None, "Finland", 4.0),
    ("Ejercicio4", None, "Ireland", 4.0),
    ("Ejercicio5", None, None, _GDP_CHANGE),
    ("Ejercicio6_1", None, "Singapore", 76.0),
    ("Ejercicio6_2", None, "Singapore", 75.75),
]


def write_csv_folders(root: Path) -> tuple[str, str]:
    """Write each CSV to its own directory and return the snapshot and history directory paths."""
    for name, text in (("snapshot", SNAPSHOT_CSV), ("history", HISTORY_CSV)):
        (root / name).mkdir()
        (root / name / f"{name}.csv").write_text(text)
    return str(root / "snapshot"), str(root / "history")
