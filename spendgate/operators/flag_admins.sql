-- Administrators: members of 'admins' or 'finops-admins'.
SELECT email, COALESCE(list_has_any(groups, ['admins', 'finops-admins']), FALSE) AS is_admin FROM user_directory
