-- Insured age plus one.
SELECT user_id, CAST(insured_age + 1 AS INTEGER) AS next_age FROM policy_holders
