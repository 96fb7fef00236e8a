SELECT entity, entity_key,
       CASE WHEN earlier.content IS NULL THEN 'inserted' WHEN later.content IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind
FROM {entity_states} earlier
FULL JOIN {entity_states@export_and_feed} later USING (entity, entity_key)
WHERE earlier.content IS DISTINCT FROM later.content
