WITH distinct_requests AS (
    SELECT DISTINCT request_id, station_id, api_version, horizon, requested_at FROM forecast_requests
),
known AS (SELECT DISTINCT station_id FROM weather_stations),
checked AS (
    SELECT d.*,
           CASE
               WHEN d.api_version IS NULL OR d.api_version NOT IN ('v1', 'v2') THEN 'bad_version'
               WHEN d.horizon IS NULL OR d.horizon NOT IN ('24horas', '48horas', '72horas') THEN 'bad_horizon'
               WHEN k.station_id IS NULL THEN 'unknown_station'
           END AS reason
    FROM distinct_requests d LEFT JOIN known k ON d.station_id = k.station_id
),
validated AS (
    SELECT request_id, station_id, api_version, horizon, requested_at,
           reason IS NULL AS accepted, reason,
           (CASE horizon WHEN '24horas' THEN 24 WHEN '48horas' THEN 48 WHEN '72horas' THEN 72 END)::INTEGER AS hours,
           CASE api_version WHEN 'v1' THEN 'arima' WHEN 'v2' THEN 'additive' END AS family
    FROM checked
)
SELECT request_id, step::INTEGER AS step, ts, strftime(ts, '%Y-%m-%d %H:%M') AS hour
FROM (
    SELECT request_id, s.step,
           date_trunc('hour', requested_at) + (s.step - 1) * INTERVAL 1 HOUR AS ts
    FROM validated, generate_series(1, 72) AS s(step)
    WHERE accepted AND s.step <= hours
)
