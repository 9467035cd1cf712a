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
observations AS (
    SELECT station_id, ts,
           avg(value) FILTER (WHERE measure = 'temp') AS temp,
           avg(value) FILTER (WHERE measure = 'hum') AS hum,
           count(*) FILTER (WHERE measure = 'temp') AS n_temp,
           count(*) FILTER (WHERE measure = 'hum') AS n_hum
    FROM valid
    GROUP BY station_id, ts
    HAVING count(*) FILTER (WHERE measure = 'temp') > 0
       AND count(*) FILTER (WHERE measure = 'hum') > 0
),
series AS (
    SELECT station_id, 'temp' AS measure, ts, temp AS y FROM observations
    UNION ALL
    SELECT station_id, 'hum' AS measure, ts, hum AS y FROM observations
),
windowed AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, measure ORDER BY ts) AS position
                   FROM series)
    WHERE position <= 1000
),
last AS (SELECT station_id, measure, max(ts) AS last_ts FROM windowed GROUP BY station_id, measure)
SELECT station_id, measure, step::INTEGER AS step, last_ts + step * INTERVAL 1 HOUR AS ts
FROM last, range(1, 25) AS steps(step)
