-- Daily estimates of the ISO weeks around 2024-12-29 23:59:30 and one minute later.
SELECT production_date, farm_id, variety_id, master_grade_id, estimate, projection,
       DATE '2024-12-23' AS range_from, DATE '2025-01-05' AS range_to
FROM daily_estimates WHERE production_date BETWEEN DATE '2024-12-23' AND DATE '2025-01-05'
