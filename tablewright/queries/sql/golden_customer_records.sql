WITH RECURSIVE callers AS (
    SELECT DISTINCT identity_key, clean_phone, lower(raw_name) AS caller FROM {rebuild_staging}
), links AS (
    SELECT DISTINCT a.identity_key AS here, b.identity_key AS there
    FROM callers a JOIN callers b USING (clean_phone, caller)
), reach(identity_key, here) AS (
    SELECT DISTINCT identity_key, identity_key FROM callers
    UNION
    SELECT identity_key, there FROM reach JOIN links USING (here)
)
SELECT person_key, arg_max(upper(raw_name[:1]) || lower(raw_name[2:]), order_id) AS full_name,
       arg_max(clean_email, order_id) AS email, arg_max(clean_phone, order_id) AS phone,
       arg_max(clean_city, order_id) FILTER (clean_city <> '' AND clean_state <> '') AS city,
       arg_max(clean_state, order_id) FILTER (clean_city <> '' AND clean_state <> '') AS state,
       count(DISTINCT identity_key) AS identity_count, count(*) AS order_count
FROM {rebuild_staging}
JOIN (SELECT identity_key, min(here) AS person_key FROM reach GROUP BY 1) USING (identity_key)
GROUP BY person_key
