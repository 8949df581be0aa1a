-- Each movement with its farm's company, kept only when the company exists.
SELECT m.movement_id, m.farm_id, c.company_id
FROM stem_movements m
LEFT JOIN farms f ON m.farm_id = f.farm_id
LEFT JOIN companies c ON f.company_id = c.company_id
