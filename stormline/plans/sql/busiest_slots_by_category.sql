WITH distinct_incidents AS (
    SELECT DISTINCT incident_id, occurred, category, district FROM incidents
),
trimmed AS (
    SELECT *, regexp_replace(occurred, '^\s+|\s+$', '', 'g') AS t FROM distinct_incidents
),
pieces AS (
    SELECT *,
           regexp_matches(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$') AS ok,
           regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS mo,
           regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS dy,
           regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS yr,
           regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS hh,
           regexp_extract(t, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS mi
    FROM trimmed
),
parsed AS (
    SELECT incident_id, occurred, category, district,
           CASE WHEN ok AND hh::INT < 24 AND mi::INT < 60
                     AND try_cast(printf('20%s-%02d-%02d', yr, mo::INT, dy::INT) AS DATE) IS NOT NULL
                THEN try_cast(printf('20%s-%02d-%02d %02d:%s:00', yr, mo::INT, dy::INT, hh::INT, mi) AS TIMESTAMP)
           END AS occurred_ts,
           nullif(upper(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS norm_category
    FROM pieces
),
cat_counts AS (
    SELECT norm_category AS category, hour(occurred_ts)::INTEGER AS slot_start, count(*) AS n
    FROM parsed
    WHERE occurred_ts IS NOT NULL AND norm_category IS NOT NULL
    GROUP BY 1, 2
),
cat_slots AS (
    SELECT category, slot_start, slot_start + 1 AS slot_end, n,
           (rank() OVER (PARTITION BY category ORDER BY n DESC))::INTEGER AS rank
    FROM cat_counts
)
SELECT category, slot_start, slot_end, n, rank FROM cat_slots WHERE rank <= 3
