-- Feature vectors of the scoreable messages and their arrival delay.
WITH typed AS (SELECT source_file, line_no, categoria, CASE WHEN regexp_full_match(numTreno, '[+-]?[0-9]+') THEN TRY_CAST(numTreno AS INTEGER) END AS numTreno, stazPart, oraPart, CASE WHEN regexp_full_match(ritardoPart, '[+-]?[0-9]+') THEN TRY_CAST(ritardoPart AS INTEGER) END AS ritardoPart, stazArr, oraArr, CASE WHEN regexp_full_match(ritardoArr, '[+-]?[0-9]+') THEN TRY_CAST(ritardoArr AS INTEGER) END AS ritardoArr, provvedimenti, variazioni FROM history_runs WHERE NOT (categoria IS NOT DISTINCT FROM 'categoria' AND numTreno IS NOT DISTINCT FROM 'numTreno' AND stazPart IS NOT DISTINCT FROM 'stazPart' AND oraPart IS NOT DISTINCT FROM 'oraPart' AND ritardoPart IS NOT DISTINCT FROM 'ritardoPart' AND stazArr IS NOT DISTINCT FROM 'stazArr' AND oraArr IS NOT DISTINCT FROM 'oraArr' AND ritardoArr IS NOT DISTINCT FROM 'ritardoArr' AND provvedimenti IS NOT DISTINCT FROM 'provvedimenti' AND variazioni IS NOT DISTINCT FROM 'variazioni')), train AS (SELECT source_file, line_no, categoria, numTreno, stazPart, ritardoPart, stazArr, ritardoArr FROM typed WHERE categoria IS NOT NULL AND numTreno IS NOT NULL AND stazPart IS NOT NULL AND ritardoPart IS NOT NULL AND stazArr IS NOT NULL AND ritardoArr IS NOT NULL), idx AS (SELECT column_name, label, cnt, CAST(row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, label) - 1 AS DOUBLE) AS idx FROM (SELECT column_name, label, count(*) AS cnt FROM (SELECT 'stazPart' AS column_name, stazPart AS label FROM train UNION ALL SELECT 'stazArr', stazArr FROM train UNION ALL SELECT 'categoria', categoria FROM train) GROUP BY column_name, label)), sizes AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS n FROM idx GROUP BY column_name),
t AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM topic_messages),
j AS (SELECT *, CASE WHEN json_valid(v) AND regexp_matches(v, '\}\s*$') THEN v END AS jv FROM t),
o AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS ov FROM j),
d AS (SELECT "partition", "offset", "timestamp", v, ov IS NOT NULL AS is_object,
  json_extract_string(ov, '$.numTreno') AS numTreno, json_extract_string(ov, '$.regione') AS regione,
  json_extract_string(ov, '$."@lt"') AS at_lt, json_extract_string(ov, '$.ritardoArr') AS ritardoArr,
  json_extract_string(ov, '$.oraPart') AS oraPart, json_extract_string(ov, '$.categoria') AS categoria,
  json_extract_string(ov, '$.stazArr') AS stazArr, json_extract_string(ov, '$.stazPart') AS stazPart,
  json_extract_string(ov, '$.ritardoPart') AS ritardoPart, json_extract_string(ov, '$.oraArr') AS oraArr,
  json_extract_string(ov, '$."@timestamp"') AS at_timestamp FROM o),
m AS (SELECT * FROM d WHERE categoria IS NOT NULL AND numTreno IS NOT NULL AND stazPart IS NOT NULL AND ritardoPart IS NOT NULL AND stazArr IS NOT NULL AND ritardoArr IS NOT NULL AND oraPart IS NOT NULL AND oraArr IS NOT NULL AND regione IS NOT NULL),
k AS (SELECT m.*, coalesce(a.idx, (SELECT n FROM sizes WHERE column_name = 'stazPart')) AS stazPart_idx,
  coalesce(b.idx, (SELECT n FROM sizes WHERE column_name = 'stazArr')) AS stazArr_idx,
  coalesce(c.idx, (SELECT n FROM sizes WHERE column_name = 'categoria')) AS categoria_idx
  FROM m LEFT JOIN idx a ON a.column_name = 'stazPart' AND a.label = m.stazPart
  LEFT JOIN idx b ON b.column_name = 'stazArr' AND b.label = m.stazArr
  LEFT JOIN idx c ON c.column_name = 'categoria' AND c.label = m.categoria),
f AS (SELECT "partition", "offset", CAST(CASE WHEN regexp_full_match(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS DOUBLE) AS num, CAST(CASE WHEN regexp_full_match(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS DOUBLE) AS dep, stazPart_idx, stazArr_idx, categoria_idx, CASE WHEN regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN regexp_full_match(regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS arr FROM k)
SELECT "partition", "offset", [num, dep, stazPart_idx, stazArr_idx, categoria_idx] AS features, arr FROM f WHERE num IS NOT NULL AND dep IS NOT NULL
