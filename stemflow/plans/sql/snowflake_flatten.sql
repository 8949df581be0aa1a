-- One wide row per variety with product, master, colour and colour group.
SELECT v.variety_id, v.variety, p.product_id, p.product, p.abbreviation, p.master_id, m.master,
       m.type_id, m.type_name, m.grouping, c.colour, g.colour_group
FROM varieties v
LEFT JOIN products p ON v.product_id = p.product_id
LEFT JOIN product_masters m ON p.master_id = m.master_id
LEFT JOIN colours c ON v.colour_id = c.colour_id
LEFT JOIN colour_groups g ON v.colour_group_id = g.colour_group_id
ORDER BY v.variety_id
