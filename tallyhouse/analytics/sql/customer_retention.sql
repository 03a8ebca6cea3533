-- uses: clean_transactions
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(timestamp))::DATE AS cohort_month
    FROM clean_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), followed AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month,
                                                  (SELECT max(transaction_date) FROM clean_transactions))))::INT
              AS months_since
    FROM cohorts
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(seen.month) AS active,
       active / cohort_size AS retention
FROM followed f
LEFT JOIN (SELECT DISTINCT customer_id, date_trunc('month', timestamp) AS month FROM clean_transactions) seen
  ON seen.customer_id = f.customer_id AND seen.month = cohort_month + to_months(months_since)
GROUP BY cohort_month, months_since
