-- Distinct values of the associate-member flag.
SELECT DISTINCT is_associate FROM users
