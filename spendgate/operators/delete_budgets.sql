-- Configs whose exact (entity_type, entity_id) no delete names.
SELECT * FROM budget_configs c
WHERE NOT EXISTS (SELECT 1 FROM budget_changes x WHERE x.action = 'delete'
                  AND x.entity_type = c.entity_type AND x.entity_id = c.entity_id)
