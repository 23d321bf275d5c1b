WITH sizes AS (
    SELECT
        (SELECT count(*) FROM silver_incremental_upsert WHERE action <> 'inserted') AS n_start,
        (SELECT count(*) FROM products_raw) AS n_unchecked,
        (SELECT count(*) FROM products_raw WHERE id IS NULL OR price < 0) AS n_bad,
        (SELECT count(*) FROM silver_products) AS n_cleaned
), first_attempt AS (
    SELECT *, n_unchecked > 0 AND n_bad = 0 AS passes, if(passes, n_unchecked, n_start) AS n_between FROM sizes
)
SELECT
    1 AS attempt, 'unchecked' AS branch, n_unchecked AS n_branch_rows, n_bad AS n_violations, passes AS is_published,
    n_start AS n_main_before, n_between AS n_main_after
FROM first_attempt
UNION ALL
SELECT 2, 'cleaned', n_cleaned, 0, n_cleaned > 0, n_between, if(n_cleaned > 0, n_cleaned, n_between) FROM first_attempt
