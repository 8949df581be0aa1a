-- Every movement with the first failed rule, NULL when clean.
WITH m AS (SELECT *, row_number() OVER (PARTITION BY movement_id ORDER BY ingest_ts) AS copy FROM stem_movements)
SELECT movement_id,
       CASE WHEN copy > 1 THEN 'repeated'
            WHEN movement_type IS NULL OR movement_type NOT IN ('EP', 'RI', 'AP', 'TR', 'DV', 'AJ') THEN 'bad_type'
            WHEN farm_id IS NULL OR block_id IS NULL OR variety_id IS NULL THEN 'missing_key'
            WHEN farm_id NOT IN (SELECT farm_id FROM farms WHERE farm_id IS NOT NULL) THEN 'unknown_farm'
            WHEN block_id NOT IN (SELECT block_id FROM geography WHERE block_id IS NOT NULL) THEN 'unknown_block'
            WHEN variety_id NOT IN (SELECT variety_id FROM varieties WHERE variety_id IS NOT NULL) THEN 'unknown_variety'
            WHEN stems IS NULL THEN 'missing_stems' END AS reason
FROM m
