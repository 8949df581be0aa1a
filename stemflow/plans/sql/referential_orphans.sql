-- References with no row in their lookup table, per column and missing id.
WITH refs AS (
  SELECT 'stem_movements.farm_id' AS reference, farm_id AS id FROM stem_movements
  WHERE farm_id IS NOT NULL AND farm_id NOT IN (SELECT farm_id FROM farms WHERE farm_id IS NOT NULL)
  UNION ALL SELECT 'daily_estimates.farm_id', farm_id FROM daily_estimates
  WHERE farm_id IS NOT NULL AND farm_id NOT IN (SELECT farm_id FROM farms WHERE farm_id IS NOT NULL)
  UNION ALL SELECT 'budget_extract.farm_id', farm_id FROM budget_extract
  WHERE farm_id IS NOT NULL AND farm_id NOT IN (SELECT farm_id FROM farms WHERE farm_id IS NOT NULL)
  UNION ALL SELECT 'stem_movements.block_id', block_id FROM stem_movements
  WHERE block_id IS NOT NULL AND block_id NOT IN (SELECT block_id FROM geography WHERE block_id IS NOT NULL)
  UNION ALL SELECT 'stem_movements.variety_id', variety_id FROM stem_movements
  WHERE variety_id IS NOT NULL AND variety_id NOT IN (SELECT variety_id FROM varieties WHERE variety_id IS NOT NULL)
  UNION ALL SELECT 'daily_estimates.variety_id', variety_id FROM daily_estimates
  WHERE variety_id IS NOT NULL AND variety_id NOT IN (SELECT variety_id FROM varieties WHERE variety_id IS NOT NULL)
  UNION ALL SELECT 'budget_extract.variety_id', variety_id FROM budget_extract
  WHERE variety_id IS NOT NULL AND variety_id NOT IN (SELECT variety_id FROM varieties WHERE variety_id IS NOT NULL)
  UNION ALL SELECT 'farms.company_id', company_id FROM farms
  WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies WHERE company_id IS NOT NULL)
  UNION ALL SELECT 'varieties.product_id', product_id FROM varieties
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
SELECT reference, CAST(id AS BIGINT) AS missing_id, CAST(COUNT(*) AS BIGINT) AS rows FROM refs GROUP BY ALL
