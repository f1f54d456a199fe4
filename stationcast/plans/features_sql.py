"""DuckDB SQL for the results of ``features`` at the default ``as_of`` time."""

SAMPLE_CTE = """
rules(horizon, days, step) AS (VALUES ('thirty', 4, 30), ('one', 7, 60), ('two', 7, 120)),
sampled AS (
    SELECT horizon, id, station_id, date, date_trunc('minute', date) AS slot, parking_bike_tot_cnt
    FROM bike_snapshots JOIN rules
      ON date BETWEEN TIMESTAMP '2024-05-13 18:01:00' - to_days(days) AND TIMESTAMP '2024-05-13 18:01:00'
     AND (hour(date) * 60 + minute(date)) % step = 0
    WHERE station_id IS NOT NULL
)"""

CELLS_CTE = f"""{SAMPLE_CTE},
winners AS (
    SELECT horizon, station_id, slot, first(parking_bike_tot_cnt ORDER BY id) AS bikes FROM sampled GROUP BY ALL
),
members AS (
    SELECT horizon, stations.*, md5('42:' || station_id) < '4ccccccd' AS is_test
    FROM (SELECT DISTINCT horizon, station_id FROM sampled) JOIN stations USING (station_id)
),
cells AS (
    SELECT horizon, station_id, slot, bikes, slot = max(slot) OVER (PARTITION BY horizon) AS is_newest
    FROM members
    JOIN (SELECT DISTINCT horizon, slot FROM sampled) USING (horizon)
    LEFT JOIN winners USING (horizon, station_id, slot)
)"""

_EXAMPLES_CTE = f"""{CELLS_CTE},
matrix AS (
    SELECT horizon, station_id, is_test, counts, [coalesce(x, 0) FOR x IN [mt1, cs2, sc4, ac5, sw8, ct1]] AS statics
    FROM (SELECT horizon, station_id, list(coalesce(bikes, 0) ORDER BY slot) AS counts FROM cells GROUP BY ALL)
    JOIN members USING (horizon, station_id)
),
examples AS (
    SELECT horizon, station_id, is_test, statics || counts[1:len(counts) - 1] AS features, counts[-1] AS label,
           statics || counts[2:] AS scoring_features
    FROM matrix
)"""

_RANGES_CTE = f"""{_EXAMPLES_CTE},
flat AS (
    SELECT horizon, station_id, is_test, label, generate_subscripts(features, 1)::INT AS position,
           unnest(features) AS value, unnest(scoring_features) AS shifted
    FROM examples
),
ranges AS (
    SELECT horizon, position, min(value) AS min_value, max(value) AS max_value,
           greatest(max(value)::DOUBLE - min(value), 1) AS width
    FROM flat WHERE NOT is_test GROUP BY ALL
)"""

HORIZON_SAMPLES_SQL = f"WITH {SAMPLE_CTE} SELECT horizon, id, station_id, date, parking_bike_tot_cnt FROM sampled"

SAMPLE_SIZES_BY_LAUNCH_SQL = """
WITH runs AS (
    SELECT launch_id, launched_at AS clock, unnest(['thirty', 'one', 'two']) AS horizon,
           (minute(launched_at) + 5) // 10 * 10 AS m,
           (minute(launched_at + INTERVAL 30 MINUTE) + 5) // 10 * 10 AS m2
    FROM job_launches
),
polls AS (SELECT date, count(*) AS n FROM bike_snapshots WHERE station_id IS NOT NULL GROUP BY ALL),
found AS (
    SELECT launch_id, horizon, n, date_trunc('minute', date) AS slot
    FROM runs JOIN polls ON date BETWEEN clock - to_days(if(horizon = 'thirty', 4, 7)) AND clock
    WHERE (minute(date) = m OR horizon = 'thirty' AND minute(date) = m2)
      AND (horizon <> 'two' OR hour(date) % 2 = hour(clock) % 2)
)
SELECT launch_id, horizon, m::INT AS rounded_minute, coalesce(sum(n), 0)::BIGINT AS row_count,
       count(DISTINCT slot) AS slots, max(slot) AS newest_slot
FROM runs LEFT JOIN found USING (launch_id, horizon) GROUP BY ALL
"""

SLOT_AXIS_SQL = f"""
WITH {SAMPLE_CTE}
SELECT horizon, (row_number() OVER axis)::INT AS position, slot, strftime(slot, '%Y_%m_%d_%Hh%Mm') AS slot_label,
       stations, date_diff('minute', lag(slot) OVER axis, slot)::INT AS step_minutes
FROM (SELECT horizon, slot, count(DISTINCT station_id) AS stations FROM sampled GROUP BY ALL)
WINDOW axis AS (PARTITION BY horizon ORDER BY slot)
"""

LAG_MATRIX_SQL = (
    f"WITH {_EXAMPLES_CTE} SELECT horizon, station_id, statics, counts FROM matrix"
)

NULL_PROFILE_SQL = f"""
WITH {CELLS_CTE},
named AS (
    SELECT horizon, strftime(slot, '%Y_%m_%d_%Hh%Mm') AS column_name, bikes AS value FROM cells
    UNION ALL
    SELECT horizon, unnest(['mt1', 'cs2', 'sc4', 'ac5', 'sw8', 'ct1']), unnest([mt1, cs2, sc4, ac5, sw8, ct1])
    FROM members
)
SELECT horizon, column_name, count(*) AS stations, count(*) - count(value) AS missing FROM named GROUP BY ALL
"""

TRAINING_EXAMPLES_SQL = f"WITH {_EXAMPLES_CTE} SELECT horizon, station_id, features, label, scoring_features FROM examples"

LABEL_DISTRIBUTION_SQL = f"""
WITH {CELLS_CTE}
SELECT horizon, coalesce(bikes, 0) AS label, count(*) AS stations, count(*) - count(bikes) AS filled
FROM cells WHERE is_newest GROUP BY ALL
"""

TRAIN_TEST_SPLIT_SQL = (
    f"WITH {CELLS_CTE} SELECT horizon, station_id, is_test FROM members"
)

SPLIT_SUMMARY_SQL = f"""
WITH {CELLS_CTE}
SELECT *, stations / sum(stations) OVER (PARTITION BY horizon) AS share
FROM (SELECT horizon, if(is_test, 'test', 'train') AS side, count(*) AS stations FROM members GROUP BY ALL)
"""

TRAINING_PREVIEW_SQL = f"""
WITH {_EXAMPLES_CTE}
SELECT station_id, features, label FROM examples WHERE horizon = 'two' AND NOT is_test ORDER BY station_id LIMIT 5
"""

MINMAX_FIT_SQL = (
    f"WITH {_RANGES_CTE} SELECT horizon, position, min_value, max_value FROM ranges"
)

MINMAX_TRANSFORM_SQL = f"""
WITH {_RANGES_CTE}
SELECT station_id, is_test, list((value::DOUBLE - min_value) / width ORDER BY position) AS scaled, label
FROM flat JOIN ranges USING (horizon, position) WHERE horizon = 'thirty' GROUP BY ALL
"""

SCALE_FOR_SCORING_SQL = f"""
WITH {_RANGES_CTE},
newest AS (
    SELECT horizon, arg_max(min_value, position) AS low, arg_max(width, position) AS span FROM ranges GROUP BY ALL
)
SELECT station_id,
       list((shifted::DOUBLE - min_value) / width ORDER BY position) AS per_feature,
       list((shifted::DOUBLE - low) / span ORDER BY position) AS last_feature
FROM flat JOIN ranges USING (horizon, position) JOIN newest USING (horizon) WHERE horizon = 'one' GROUP BY ALL
"""
