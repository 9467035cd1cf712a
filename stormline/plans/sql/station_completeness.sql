WITH readings AS (
    SELECT 'temp' AS measure, reading_id, station_id, observed_at, value, received_at, batch
    FROM temperature_readings
    UNION ALL
    SELECT 'hum' AS measure, reading_id, station_id, observed_at, value, received_at, batch
    FROM humidity_readings
),
checked AS (
    SELECT r.*,
           CASE
               WHEN r.station_id IS NULL THEN 'no_station'
               WHEN s.station_id IS NULL THEN 'unknown_station'
               WHEN r.observed_at IS NULL THEN 'no_time'
               WHEN r.value IS NULL OR isnan(r.value) THEN 'no_value'
               WHEN (r.measure = 'temp' AND r.value < 0)
                 OR (r.measure = 'hum' AND (r.value < 0 OR r.value > 100)) THEN 'out_of_range'
           END AS reason
    FROM readings r
    LEFT JOIN (SELECT DISTINCT station_id FROM weather_stations) s ON r.station_id = s.station_id
),
valid AS (
    SELECT DISTINCT measure, reading_id, station_id, observed_at,
           date_trunc('hour', observed_at) AS ts, value
    FROM checked
    WHERE reason IS NULL
),
hours AS (SELECT DISTINCT station_id, measure, ts FROM valid),
stepped AS (
    SELECT station_id, measure, ts,
           lag(ts) OVER (PARTITION BY station_id, measure ORDER BY ts) AS prev
    FROM hours
),
spans AS (
    SELECT station_id, measure, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS hours_present,
           coalesce(max(date_diff('hour', prev, ts) - 1), 0) AS longest_gap_hours
    FROM stepped
    GROUP BY station_id, measure
),
vals AS (
    SELECT station_id, measure, count(DISTINCT value) AS distinct_values
    FROM valid GROUP BY station_id, measure
)
SELECT s.station_id, s.measure, first_ts, last_ts,
       date_diff('hour', first_ts, last_ts) + 1 AS hours_expected,
       hours_present,
       date_diff('hour', first_ts, last_ts) + 1 - hours_present AS hours_missing,
       longest_gap_hours, distinct_values
FROM spans s JOIN vals v ON s.station_id = v.station_id AND s.measure = v.measure
