"""Shared pieces of the DuckDB expected-result SQL used to test the Spark queries.

Each query module keeps its own expected-result SQL next to its code; these fragments
define the same building blocks the Spark side uses (date as written, latest
version, clean sessions) once, in DuckDB's dialect.
"""

# The date as written: a strict yyyy-MM-dd prefix that is a real calendar date.
DATE_AS_WRITTEN = (
    "CASE WHEN regexp_matches(startTime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(substr(startTime, 1, 10) AS DATE) END"
)

LABEL = "replace(exercise_type, 'METER_ENDURANCE', 'METER')"

VALID_DISTANCE = "CASE WHEN distance_m > 0 AND distance_m <= 100000 THEN distance_m END"

UTC_ARRIVAL_DATE = "CAST(timezone('UTC', ingest_ts) AS DATE)"

# Latest version per measurement id, then the 2019-onwards date filter.
CLEAN_SESSIONS_CTE = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY measurement_id ORDER BY ingest_ts DESC) AS rn
    FROM measurements) WHERE rn = 1),
clean AS (
  SELECT *, {DATE_AS_WRITTEN} AS date, {LABEL} AS label
  FROM latest WHERE year({DATE_AS_WRITTEN}) >= 2019)
"""

# The same Unicode white space as a character list for DuckDB's trim().
UNICODE_SPACE_CHARS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def sql_trim(expr: str) -> str:
    """DuckDB expression stripping Unicode white space from both ends of ``expr``."""
    return f"trim({expr}, '{UNICODE_SPACE_CHARS}')"
