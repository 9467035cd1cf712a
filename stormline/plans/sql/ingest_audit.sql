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
)
SELECT measure, batch,
       count(*) AS n_rows,
       count(DISTINCT reading_id) AS distinct_readings,
       count(*) - count(DISTINCT reading_id) AS copies,
       count(DISTINCT reading_id) FILTER (WHERE reason IS NOT NULL) AS invalid,
       count(DISTINCT reading_id) FILTER (
           WHERE observed_at IS NOT NULL AND received_at > observed_at + INTERVAL 1 HOUR) AS late,
       min(received_at) AS first_received,
       max(received_at) AS last_received
FROM checked
GROUP BY measure, batch
