-- Cut-type and brand labels swapped for ids numbered in binary order, NULL last.
WITH c AS (SELECT cut_type, row_number() OVER (ORDER BY cut_type ASC NULLS LAST) AS id
           FROM (SELECT DISTINCT cut_type FROM stem_movements)),
     b AS (SELECT brand, row_number() OVER (ORDER BY brand ASC NULLS LAST) AS id
           FROM (SELECT DISTINCT brand FROM stem_movements))
SELECT m.movement_id, CAST(c.id AS BIGINT) AS idTipoCorte, CAST(b.id AS BIGINT) AS idMarca
FROM stem_movements m
LEFT JOIN c ON m.cut_type IS NOT DISTINCT FROM c.cut_type
LEFT JOIN b ON m.brand IS NOT DISTINCT FROM b.brand
