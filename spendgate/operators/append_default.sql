-- Default versions plus a new one: 6.00 / 25.00 / 75.00 by budget.admin@acme.example at 2026-11-26 12:00 UTC.
SELECT * FROM default_budgets
UNION ALL
SELECT COALESCE((SELECT MAX(id) FROM default_budgets), 0) + 1, 6.00, 25.00, 75.00,
       TIMESTAMPTZ '2026-11-26 12:00:00+00', 'budget.admin@acme.example'
