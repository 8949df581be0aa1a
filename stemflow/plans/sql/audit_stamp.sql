-- Budget rows stamped with origin, one run time and a state flag.
SELECT *, 'Sistema' AS Origen, TIMESTAMP '2024-06-12 12:00:00' AS FechaEjecucion, 1 AS Estado
FROM budget_extract
