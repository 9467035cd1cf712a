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
counts AS (
    SELECT count(*) FILTER (WHERE class = 0) AS n0, count(*) FILTER (WHERE class = 1) AS n1 FROM clean
),
fractions AS (
    SELECT c.cls AS class,
           CASE WHEN least(n0, n1) = 0 THEN 0.0::DOUBLE
                WHEN (CASE c.cls WHEN 0 THEN n0 ELSE n1 END) = least(n0, n1) THEN 1.0::DOUBLE
                ELSE least(n0, n1)::DOUBLE / greatest(n0, n1)::DOUBLE END AS f
    FROM counts, (VALUES (0), (1)) c(cls)
),
balanced AS (
    SELECT clean.* FROM clean JOIN fractions ON clean.class = fractions.class
    WHERE (('0x' || substr(md5('balance:5000:' || sample_id::VARCHAR), 1, 8))::BIGINT::DOUBLE / 4294967296.0::DOUBLE) < f
)
SELECT * FROM balanced
