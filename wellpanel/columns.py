"""Column names and types shared by all jobs."""

COUNTRY = "country_name"
REGION = "regional_indicator"
CONTINENT = "continent"
YEAR = "year"
LADDER = "ladder_score"
GDP = "logged_gdp_per_capita"
LIFE = "healthy_life_expectancy"

PANEL_MEASURES = (LADDER, GDP, LIFE)
PANEL_COLUMNS = (COUNTRY, YEAR, *PANEL_MEASURES)
SCORE_COLUMNS = (COUNTRY, YEAR, LADDER)
EXPLANATORY_MEASURES = (
    GDP,
    "social_support",
    LIFE,
    "freedom_of_choice",
    "generosity",
    "perceived_corruption",
)
ALL_MEASURES = (LADDER, *EXPLANATORY_MEASURES)

COLUMN_TYPES = {
    COUNTRY: "string",
    REGION: "string",
    YEAR: "bigint",
    **dict.fromkeys(ALL_MEASURES, "double"),
}

# Values outside these ranges are data entry errors, e.g. a life expectancy of 6.5 instead of 65.
PLAUSIBLE_RANGES = {LADDER: (0, 10), GDP: (4, 14), LIFE: (20, 100)}

# Maps history column names to the three panel measures.
HISTORY_RENAMES = {
    "life_ladder": LADDER,
    "log_gdp_per_capita": GDP,
    "healthy_life_expectancy_at_birth": LIFE,
}
HISTORY_NAMES = {panel: history for history, panel in HISTORY_RENAMES.items()}

# Source types. A snapshot is a single yearly edition and has no year column.
SNAPSHOT = "snapshot"
HISTORY = "history"
SNAPSHOT_YEAR = 2021
