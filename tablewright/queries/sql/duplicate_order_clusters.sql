WITH RECURSIVE uses AS (
    SELECT DISTINCT sale_seq, order_id FROM {loadable_rows}
), links AS (
    SELECT DISTINCT a.sale_seq AS here, b.sale_seq AS there FROM uses a JOIN uses b USING (order_id)
), reach(sale_seq, here) AS (
    SELECT DISTINCT sale_seq, sale_seq FROM uses
    UNION
    SELECT sale_seq, there FROM reach JOIN links USING (here)
)
SELECT row_seq, cluster_seq, count(*) OVER together AS cluster_size,
       count(kept.identity_key) OVER together AS kept_rows
FROM {loadable_rows}
JOIN (SELECT sale_seq, min(here) AS cluster_seq FROM reach GROUP BY 1) USING (sale_seq)
LEFT JOIN {rebuild_staging} kept USING (row_seq)
WINDOW together AS (PARTITION BY cluster_seq)
