-- uses: lenient_first_copies
SELECT * EXCLUDE (broken_rules) FROM lenient_first_copies
