-- Farms with their validated company.
SELECT f.farm_id, f.farm_name, c.company_id
FROM farms f LEFT JOIN companies c ON f.company_id = c.company_id
