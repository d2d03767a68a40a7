WITH cohorts AS (
    SELECT customer_id, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM dated_sales
    GROUP BY customer_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, round(sum(amount), 2) AS net_revenue
FROM dated_sales JOIN cohorts USING (customer_id)
GROUP BY cohort_week, week_start, cohort_size
