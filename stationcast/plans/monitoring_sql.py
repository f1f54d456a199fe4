"""DuckDB SQL for the results of ``monitoring``."""

from stationcast.plans.ingest_sql import ENTRIES_CTE

POLL_COMPLETENESS_SQL = f"""
WITH {ENTRIES_CTE},
polls AS (SELECT date, count(*) AS pages, count(*) FILTER (bad_page) AS bad_pages FROM parsed_pages GROUP BY ALL)
SELECT date, pages, bad_pages, count(position) AS entries,
       count(*) FILTER (reason = 'unknown_station') AS unknown_entries,
       count(DISTINCT station_id) FILTER (reason IS DISTINCT FROM 'unknown_station') AS stations_seen,
       (SELECT count(*) FROM stations) - stations_seen AS stations_missing
FROM polls LEFT JOIN entries USING (date) GROUP BY date, pages, bad_pages
"""

FEED_OUTAGES_SQL = """
WITH dates AS (SELECT date FROM bike_snapshots WHERE station_id IS NOT NULL),
observed AS (SELECT DISTINCT date_trunc('minute', date) AS slot FROM dates WHERE minute(date) % 10 = 0),
steps AS (SELECT slot + INTERVAL 10 MINUTE AS first_slot, lead(slot) OVER (ORDER BY slot) AS resumed FROM observed)
SELECT first_slot, resumed - INTERVAL 10 MINUTE AS last_slot, date_diff('minute', first_slot, resumed) // 10 AS slots,
       (SELECT count(*) FROM dates WHERE date >= first_slot AND date < resumed) AS off_grid_rows
FROM steps WHERE resumed > first_slot
"""

STATION_GAPS_SQL = """
WITH reports AS (
    SELECT DISTINCT station_id, date FROM bike_snapshots SEMI JOIN stations USING (station_id) WHERE date IS NOT NULL
),
steps AS (
    SELECT station_id, date AS gap_start, lead(date) OVER (PARTITION BY station_id ORDER BY date) AS resumed,
           coalesce(resumed, max(date) OVER ()) AS gap_end
    FROM reports
)
SELECT station_id, gap_start, gap_end, date_sub('second', gap_start, gap_end) AS gap_seconds, resumed IS NULL AS ongoing
FROM steps WHERE gap_end > gap_start + INTERVAL 30 MINUTE
"""

LATE_SNAPSHOTS_SQL = """
SELECT *, date_sub('second', date, newest_before) AS delay_seconds
FROM (
    SELECT id, station_id, date,
           max(date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM bike_snapshots
)
WHERE date < newest_before - INTERVAL 6 MINUTE
"""
