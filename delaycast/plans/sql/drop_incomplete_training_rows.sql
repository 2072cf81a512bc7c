-- Typed history rows with all six training columns present.
WITH typed AS (SELECT source_file, line_no, categoria, CASE WHEN regexp_full_match(numTreno, '[+-]?[0-9]+') THEN TRY_CAST(numTreno AS INTEGER) END AS numTreno, stazPart, oraPart, CASE WHEN regexp_full_match(ritardoPart, '[+-]?[0-9]+') THEN TRY_CAST(ritardoPart AS INTEGER) END AS ritardoPart, stazArr, oraArr, CASE WHEN regexp_full_match(ritardoArr, '[+-]?[0-9]+') THEN TRY_CAST(ritardoArr AS INTEGER) END AS ritardoArr, provvedimenti, variazioni FROM history_runs WHERE NOT (categoria IS NOT DISTINCT FROM 'categoria' AND numTreno IS NOT DISTINCT FROM 'numTreno' AND stazPart IS NOT DISTINCT FROM 'stazPart' AND oraPart IS NOT DISTINCT FROM 'oraPart' AND ritardoPart IS NOT DISTINCT FROM 'ritardoPart' AND stazArr IS NOT DISTINCT FROM 'stazArr' AND oraArr IS NOT DISTINCT FROM 'oraArr' AND ritardoArr IS NOT DISTINCT FROM 'ritardoArr' AND provvedimenti IS NOT DISTINCT FROM 'provvedimenti' AND variazioni IS NOT DISTINCT FROM 'variazioni'))
SELECT source_file, line_no, categoria, numTreno, stazPart, ritardoPart, stazArr, ritardoArr FROM typed WHERE categoria IS NOT NULL AND numTreno IS NOT NULL AND stazPart IS NOT NULL AND ritardoPart IS NOT NULL AND stazArr IS NOT NULL AND ritardoArr IS NOT NULL
