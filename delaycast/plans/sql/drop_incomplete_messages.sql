-- Decoded messages carrying all nine required fields.
WITH t AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM topic_messages),
j AS (SELECT *, CASE WHEN json_valid(v) AND regexp_matches(v, '\}\s*$') THEN v END AS jv FROM t),
o AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS ov FROM j),
d AS (SELECT "partition", "offset", "timestamp", v, ov IS NOT NULL AS is_object,
  json_extract_string(ov, '$.numTreno') AS numTreno, json_extract_string(ov, '$.regione') AS regione,
  json_extract_string(ov, '$."@lt"') AS at_lt, json_extract_string(ov, '$.ritardoArr') AS ritardoArr,
  json_extract_string(ov, '$.oraPart') AS oraPart, json_extract_string(ov, '$.categoria') AS categoria,
  json_extract_string(ov, '$.stazArr') AS stazArr, json_extract_string(ov, '$.stazPart') AS stazPart,
  json_extract_string(ov, '$.ritardoPart') AS ritardoPart, json_extract_string(ov, '$.oraArr') AS oraArr,
  json_extract_string(ov, '$."@timestamp"') AS at_timestamp FROM o)
SELECT "partition", "offset", categoria, numTreno, stazPart, ritardoPart, stazArr, ritardoArr, oraPart, oraArr, regione FROM d WHERE categoria IS NOT NULL AND numTreno IS NOT NULL AND stazPart IS NOT NULL AND ritardoPart IS NOT NULL AND stazArr IS NOT NULL AND ritardoArr IS NOT NULL AND oraPart IS NOT NULL AND oraArr IS NOT NULL AND regione IS NOT NULL
