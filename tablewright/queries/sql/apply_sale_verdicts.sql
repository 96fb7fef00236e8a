WITH judged AS (
    SELECT pair_id, same_sale, l.order_id AS one, r.order_id AS other
    FROM reviewed_pairs
    JOIN {loadable_rows} l ON l.row_seq = left_seq
    JOIN {loadable_rows} r ON r.row_seq = right_seq
    WHERE same_sale IN (0, 1) AND l.order_id <> r.order_id
), verdicts AS (
    SELECT DISTINCT ON (one, other) *
    FROM (FROM judged UNION ALL SELECT pair_id, same_sale, other, one FROM judged)
    ORDER BY pair_id DESC
), restored AS (
    SELECT DISTINCT ON (lost.order_id)
           lost.order_id, lost.row_seq, max(pair_id) OVER (PARTITION BY lost.order_id) AS restored_by
    FROM {loadable_rows} lost
    JOIN {loadable_rows} won ON won.row_seq = lost.sale_seq
    JOIN verdicts ON one = lost.order_id AND other = won.order_id AND same_sale = 0
    WHERE lost.order_id NOT IN (SELECT order_id FROM {rebuild_staging})
    ORDER BY (lost.clean_email IS NOT NULL, lost.clean_phone IS NOT NULL, lost.row_seq) DESC
), candidates AS (
    FROM restored UNION ALL SELECT order_id, row_seq, NULL FROM {rebuild_staging}
), decided AS (
    SELECT *, (SELECT max(pair_id) FROM verdicts JOIN candidates earlier ON earlier.order_id = other
               WHERE one = c.order_id AND same_sale = 1 AND earlier.row_seq < c.row_seq) AS removed_by
    FROM candidates c
)
SELECT order_id,
       CASE WHEN removed_by IS NOT NULL THEN 'removed'
            WHEN restored_by IS NOT NULL THEN 'restored' ELSE 'kept' END AS action,
       row_seq, identity_key, product_key, amount, coalesce(removed_by, restored_by) AS pair_id
FROM decided JOIN {loadable_rows} USING (order_id, row_seq) JOIN {identity_key} USING (row_seq)
