-- Stems and movements per ISO week and validated company.
SELECT CAST(isoyear(m.work_date) AS INTEGER) AS iso_year, CAST(week(m.work_date) AS INTEGER) AS iso_week,
       c.company_id, CAST(SUM(m.stems) AS BIGINT) AS stems, CAST(COUNT(*) AS BIGINT) AS movements
FROM stem_movements m
LEFT JOIN farms f ON m.farm_id = f.farm_id
LEFT JOIN companies c ON f.company_id = c.company_id
WHERE m.movement_type IN ('EP', 'RI', 'AP')
GROUP BY ALL
