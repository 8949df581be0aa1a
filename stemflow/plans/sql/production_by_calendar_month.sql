-- Stems per farm and ISO-calendar month (the month of the week's Thursday).
WITH m AS (SELECT *, work_date - CAST(isodow(work_date) - 1 AS INTEGER) + 3 AS thu
           FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP'))
SELECT farm_id, CAST(year(thu) AS INTEGER) AS Ano, CAST(month(thu) AS INTEGER) AS Mes,
       CAST(SUM(stems) AS BIGINT) AS stems, CAST(COUNT(DISTINCT work_date) AS BIGINT) AS days
FROM m GROUP BY ALL
