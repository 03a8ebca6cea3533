-- uses: first_copies
SELECT * EXCLUDE (broken_rules) FROM first_copies
