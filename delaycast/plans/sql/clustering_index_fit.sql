-- The clustering job's own origin and destination indexes.
WITH lines AS (SELECT source_file, line_no, CASE WHEN regexp_full_match(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS numTreno, CASE WHEN regexp_full_match(regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS ritardoArr, CASE WHEN regexp_full_match(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS ritardoPart, stazPart, stazArr FROM history_runs WHERE NOT (categoria IS NOT DISTINCT FROM 'categoria' AND numTreno IS NOT DISTINCT FROM 'numTreno' AND stazPart IS NOT DISTINCT FROM 'stazPart' AND oraPart IS NOT DISTINCT FROM 'oraPart' AND ritardoPart IS NOT DISTINCT FROM 'ritardoPart' AND stazArr IS NOT DISTINCT FROM 'stazArr' AND oraArr IS NOT DISTINCT FROM 'oraArr' AND ritardoArr IS NOT DISTINCT FROM 'ritardoArr' AND provvedimenti IS NOT DISTINCT FROM 'provvedimenti' AND variazioni IS NOT DISTINCT FROM 'variazioni')), crows AS (SELECT * FROM lines WHERE numTreno IS NOT NULL AND ritardoArr IS NOT NULL AND ritardoPart IS NOT NULL AND stazPart IS NOT NULL AND stazArr IS NOT NULL),
idx AS (SELECT column_name, label, cnt, CAST(row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, label) - 1 AS DOUBLE) AS idx FROM (SELECT column_name, label, count(*) AS cnt FROM (SELECT 'stazPart' AS column_name, stazPart AS label FROM crows UNION ALL SELECT 'stazArr', stazArr FROM crows) GROUP BY column_name, label))
SELECT * FROM idx
