WITH RECURSIVE phones AS (
    SELECT DISTINCT identity_key, clean_phone FROM {rebuild_staging}
    WHERE clean_phone <> repeat(clean_phone[1], 10)
), links AS (
    SELECT DISTINCT a.identity_key AS here, b.identity_key AS there
    FROM phones a JOIN phones b USING (clean_phone)
), reach(identity_key, here) AS (
    SELECT DISTINCT identity_key, identity_key FROM {rebuild_staging}
    UNION
    SELECT identity_key, there FROM reach JOIN links USING (here)
)
SELECT identity_key, min(here) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY 1
