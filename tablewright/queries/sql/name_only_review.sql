SELECT identity_key, count(*) AS order_count, max(order_id) AS last_order_id,
       count(DISTINCT (lower(clean_city), clean_state)) FILTER (clean_city <> '' AND clean_state <> '')
           AS place_count,
       (SELECT count(DISTINCT other.identity_key) FROM {rebuild_staging} other
        WHERE coalesce(other.clean_email, other.clean_phone) IS NOT NULL
          AND lower(other.raw_name) = s.identity_key) AS known_namesakes
FROM {rebuild_staging} s
WHERE clean_email IS NULL AND clean_phone IS NULL
GROUP BY identity_key
