WITH
-- @common
_ AS (SELECT 1)
SELECT * FROM attributed
