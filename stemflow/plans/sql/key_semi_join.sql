-- Varieties referenced by at least one movement.
SELECT variety_id, variety, product_id FROM varieties
WHERE variety_id IN (SELECT variety_id FROM stem_movements WHERE variety_id IS NOT NULL)
