"""Shared SQL fragments (DuckDB dialect) for the validity rules of the rental
tables, used by the ``*_SQL`` constants of the plan modules."""

from cadence.schema import CATEGORY_LEVELS, NUMERIC_COLUMNS

INT32_TEXT_SQL = "(regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS INTEGER) IS NOT NULL)"

VALID_DATE_SQL = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"
)

IN_LEVELS_SQL = "({c} BETWEEN {lo} AND {hi} AND {c} = floor({c}))"

HOUR_USABLE_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in NUMERIC_COLUMNS]
    + [VALID_DATE_SQL.format(c="dteday")]
    + [IN_LEVELS_SQL.format(c=c, lo=lo, hi=hi) for c, (lo, hi) in CATEGORY_LEVELS.items()]
)

# hour_clean as a CTE body: latest load per zone hour, then the row rules.
HOUR_CLEAN_CTE = f"""
hour_latest AS (
    SELECT * FROM hour_rentals WHERE hr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id, dteday, hr ORDER BY loaded_at DESC) = 1
),
hour_clean AS (
    SELECT * FROM hour_latest WHERE {HOUR_USABLE_SQL}
)"""

DAY_LATEST_CTE = f"""
day_latest AS (
    SELECT * FROM day_rentals WHERE {VALID_DATE_SQL.format(c="dteday")}
    QUALIFY row_number() OVER (PARTITION BY zone_id, dteday ORDER BY loaded_at DESC) = 1
)"""
