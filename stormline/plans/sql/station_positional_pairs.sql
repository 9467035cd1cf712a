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
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, measure
                                 ORDER BY observed_at, reading_id) - 1 AS row_idx
    FROM valid
)
SELECT h.station_id, h.row_idx, h.observed_at AS ts, t.value AS temp, h.value AS hum
FROM numbered h
JOIN numbered t ON h.station_id = t.station_id AND h.row_idx = t.row_idx
WHERE h.measure = 'hum' AND t.measure = 'temp'
