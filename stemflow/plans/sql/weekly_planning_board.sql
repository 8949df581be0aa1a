-- Stems of all planning sources per ISO week, valid company and valid master product.
WITH r AS (
    SELECT year AS y, week AS w, farm_id, variety_id, budget_stems AS b, NULL AS e, NULL AS p, NULL AS s FROM budget_extract
    UNION ALL SELECT isoyear(production_date), week(production_date), farm_id, variety_id, NULL, estimate, projection, NULL
    FROM daily_estimates
    UNION ALL SELECT isoyear(work_date), week(work_date), farm_id, variety_id, NULL, NULL, NULL, stems
    FROM stem_movements WHERE movement_type IN ('EP', 'RI', 'AP'))
SELECT CAST(y AS INTEGER) AS iso_year, CAST(w AS INTEGER) AS iso_week, c.company_id, m.master_id,
       CAST(sum(b) AS BIGINT) AS budget_stems, CAST(sum(e) AS BIGINT) AS estimated_stems,
       CAST(sum(p) AS BIGINT) AS projected_stems, CAST(sum(s) AS BIGINT) AS produced_stems
FROM r LEFT JOIN farms f USING (farm_id) LEFT JOIN companies c ON c.company_id = f.company_id
LEFT JOIN varieties v ON v.variety_id = r.variety_id LEFT JOIN products d ON d.product_id = v.product_id
LEFT JOIN product_masters m ON m.master_id = d.master_id
GROUP BY ALL
