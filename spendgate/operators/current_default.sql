-- The default budget version with the greatest id.
SELECT * FROM default_budgets ORDER BY id DESC LIMIT 1
