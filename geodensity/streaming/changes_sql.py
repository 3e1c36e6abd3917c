"""Reference SQL (DuckDB dialect) for the change-feed jobs, used by the tests."""

from __future__ import annotations

CHANGES_PER_HOUR_SQL = """
WITH d AS (SELECT DISTINCT kind, id, version, action, ts FROM element_changes)
SELECT date_trunc('hour', ts) AS window_start, kind, action, count(*) AS n_changes,
    count(DISTINCT id) AS n_elements
FROM d GROUP BY ALL
"""

STREAM_ELEMENT_STATE_SQL = """
SELECT kind, id, version, action, seq, ts, action = 'delete' AS deleted
FROM (SELECT *, row_number() OVER (PARTITION BY kind, id ORDER BY version DESC, seq) AS rn FROM element_changes)
WHERE rn = 1
"""
