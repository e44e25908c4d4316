-- Active warnings, expired or not.
SELECT * FROM budget_warnings WHERE is_active
