WITH distinct_samples AS (SELECT DISTINCT * FROM contact_samples),
trimmed AS (
    SELECT *, regexp_replace(pred_rch_r1_m4, '^\s+|\s+$', '', 'g') AS txt FROM distinct_samples
),
parts AS (
    SELECT *,
           regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS numeric,
           regexp_extract(txt, '^[+-]?([0-9]*)', 1) AS digits
    FROM trimmed
),
cast_values AS (
    SELECT *,
           (CASE WHEN starts_with(txt, '-') THEN -1 ELSE 1 END)
             * (CASE WHEN digits = '' THEN 0::HUGEINT ELSE try_cast(digits AS HUGEINT) END) AS whole
    FROM parts
),
cast_samples AS (
    SELECT *,
           CASE WHEN numeric AND whole BETWEEN -2147483648 AND 2147483647 THEN whole::INTEGER END AS cast_feature
    FROM cast_values
),
clean AS (
    SELECT sample_id, pred_sa_central, pssm_r2_0_k, pssm_r2_1_g, pssm_r1_1_h, pssm_r2_0_e,
           cast_feature AS pred_rch_r1_m4, class
    FROM cast_samples
    WHERE pred_sa_central IS NOT NULL AND pssm_r2_0_k IS NOT NULL AND pssm_r2_1_g IS NOT NULL
      AND pssm_r1_1_h IS NOT NULL AND pssm_r2_0_e IS NOT NULL AND cast_feature IS NOT NULL
      AND class IN (0, 1)
),
outcomes AS (
    SELECT CASE
               WHEN pred_rch_r1_m4 IS NULL THEN 'null'
               WHEN txt = '' THEN 'empty'
               WHEN NOT numeric THEN 'not_numeric'
               WHEN cast_feature IS NULL THEN 'out_of_range'
               WHEN regexp_full_match(txt, '[+-]?[0-9]+') AND txt <> pred_rch_r1_m4 THEN 'padded'
               WHEN contains(txt, '.') THEN 'truncated'
               ELSE 'integer'
           END AS outcome
    FROM cast_samples
)
SELECT outcome, count(*) AS n, outcome IN ('null', 'empty', 'not_numeric', 'out_of_range') AS casts_to_null
FROM outcomes GROUP BY outcome
