WITH
-- @common
_ AS (SELECT 1)
SELECT count(*) AS n_rows, count(*) - count(rev) AS n_missing, min(rev) AS min_rev,
       quantile_cont(rev, 0.25) AS q1_rev, quantile_cont(rev, 0.5) AS median_rev, avg(rev) AS mean_rev,
       quantile_cont(rev, 0.75) AS q3_rev, max(rev) AS max_rev
FROM attributed
