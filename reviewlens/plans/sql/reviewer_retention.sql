WITH {typed_reviews},
months AS (
    SELECT DISTINCT user_id, date_trunc('month', make_timestamp(review_time * 1000000))::DATE AS month
    FROM typed WHERE user_id IS NOT NULL AND review_time >= 0 AND review_time < 253402300800
),
active AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM months),
counts AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, count(*) AS active_users
    FROM active GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_users, active_users, active_users::DOUBLE / cohort_users * 100 AS retained_pct
FROM counts JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM active GROUP BY cohort_month) USING (cohort_month)
