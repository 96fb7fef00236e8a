SELECT order_id,
       CASE WHEN actual.facts IS NULL THEN 'inserted'
            WHEN reversed.facts IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind
FROM {order_facts} actual FULL JOIN {order_facts@reversed_export} reversed USING (order_id)
WHERE actual.facts IS DISTINCT FROM reversed.facts
