-- Products after the ordered propagation and potted rules, first match wins.
SELECT p.product_id,
       CASE WHEN p.product LIKE '%PLANTA MADRE%' THEN 'PLANTA MADRE'
            WHEN p.product LIKE '%ENRAIZAMIENTO%' THEN 'ENRAIZAMIENTO' ELSE m.master END AS Maestro,
       CASE WHEN p.product LIKE '%PLANTA MADRE%' OR p.product LIKE '%ENRAIZAMIENTO%' THEN m.grouping
            WHEN m.master LIKE '%PROPAG%' THEN 'PROPAG'
            WHEN m.master LIKE '%POTTED%' THEN 'POTTED' ELSE m.grouping END AS Agrupador,
       CASE WHEN p.product LIKE '%PLANTA MADRE%' OR p.product LIKE '%ENRAIZAMIENTO%' THEN 6
            WHEN m.master LIKE '%PROPAG%' OR m.master LIKE '%POTTED%' THEN 0 ELSE m.type_id END AS idTipoProducto,
       CASE WHEN p.product LIKE '%PLANTA MADRE%' OR p.product LIKE '%ENRAIZAMIENTO%' THEN 'ESQUEJES'
            WHEN m.master LIKE '%PROPAG%' THEN 'PROPAGACION'
            WHEN m.master LIKE '%POTTED%' THEN 'POTTED' ELSE m.type_name END AS Tipo
FROM products p LEFT JOIN product_masters m ON p.master_id = m.master_id
