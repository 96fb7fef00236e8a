SELECT copy_kind, count(row_seq) AS planted_rows,
       count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
       count(*) FILTER (fate = 'first_pass') AS first_pass_rows,
       count(*) FILTER (fate = 'second_pass') AS second_pass_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows
FROM unnest(['original', 'resend', 'rekeyed']) AS kinds(copy_kind)
LEFT JOIN {planted_export} USING (copy_kind)
LEFT JOIN {row_lineage@planted_export} USING (row_seq)
GROUP BY copy_kind
