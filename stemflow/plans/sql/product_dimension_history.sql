-- Versions of the flattened products across the loads of 2024-01-01 and 2024-07-01.
WITH v AS (SELECT DATE '2024-01-01' AS day, * FROM varieties UNION ALL BY NAME SELECT DATE '2024-07-01' AS day, * FROM varieties_next),
     f AS (SELECT day, variety_id, variety, p.product_id, p.product, p.master_id, m.master, c.colour, g.colour_group,
                  CASE WHEN p.product = 'ROSES SPRAY' THEN 'SPRAY' WHEN c.colour = 'RED' THEN 'ROJOS' ELSE 'COLORES' END AS colour_class,
                  CASE WHEN active THEN 1 ELSE 0 END AS active, CASE WHEN dyed THEN 1 ELSE 0 END AS dyed,
                  breeder_nit, owner, owner_since
           FROM v LEFT JOIN products p USING (product_id) LEFT JOIN product_masters m ON m.master_id = p.master_id
                  LEFT JOIN colours c USING (colour_id) LEFT JOIN colour_groups g USING (colour_group_id)),
     a AS (SELECT * FROM f WHERE day = DATE '2024-01-01'), b AS (SELECT * FROM f WHERE day = DATE '2024-07-01'),
     same AS (SELECT * EXCLUDE day FROM a INTERSECT SELECT * EXCLUDE day FROM b)
SELECT * EXCLUDE day, day AS valid_from,
       CASE WHEN variety_id NOT IN (SELECT variety_id FROM same) THEN DATE '2024-07-01' END AS valid_to FROM a
UNION ALL
SELECT * EXCLUDE day, day, NULL FROM b WHERE variety_id NOT IN (SELECT variety_id FROM same)
