-- Budget procedure rows of the requested years.
SELECT * FROM budget_extract WHERE year IN (2018, 2019, 2020, 2021, 2022, 2023, 2024, 2025, 2026)
