-- Every budget config with its label.
SELECT entity_type, entity_id, daily_dollar_limit, weekly_dollar_limit, monthly_dollar_limit, is_custom,
       CASE WHEN daily_dollar_limit IS NULL AND weekly_dollar_limit IS NULL AND monthly_dollar_limit IS NULL THEN 'Unlimited'
            WHEN is_custom THEN 'Custom' ELSE 'Default' END AS label
FROM budget_configs
