-- Rows per cluster under the two given centres.
WITH lines AS (SELECT source_file, line_no, CASE WHEN regexp_full_match(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(numTreno, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS numTreno, CASE WHEN regexp_full_match(regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(ritardoArr, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS ritardoArr, CASE WHEN regexp_full_match(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_extract(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '^([+-]?)', 1) || '0' || regexp_extract(regexp_replace(ritardoPart, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END AS ritardoPart, stazPart, stazArr FROM history_runs WHERE NOT (categoria IS NOT DISTINCT FROM 'categoria' AND numTreno IS NOT DISTINCT FROM 'numTreno' AND stazPart IS NOT DISTINCT FROM 'stazPart' AND oraPart IS NOT DISTINCT FROM 'oraPart' AND ritardoPart IS NOT DISTINCT FROM 'ritardoPart' AND stazArr IS NOT DISTINCT FROM 'stazArr' AND oraArr IS NOT DISTINCT FROM 'oraArr' AND ritardoArr IS NOT DISTINCT FROM 'ritardoArr' AND provvedimenti IS NOT DISTINCT FROM 'provvedimenti' AND variazioni IS NOT DISTINCT FROM 'variazioni')), crows AS (SELECT * FROM lines WHERE numTreno IS NOT NULL AND ritardoArr IS NOT NULL AND ritardoPart IS NOT NULL AND stazPart IS NOT NULL AND stazArr IS NOT NULL),
idx AS (SELECT column_name, label, cnt, CAST(row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, label) - 1 AS DOUBLE) AS idx FROM (SELECT column_name, label, count(*) AS cnt FROM (SELECT 'stazPart' AS column_name, stazPart AS label FROM crows UNION ALL SELECT 'stazArr', stazArr FROM crows) GROUP BY column_name, label)), x AS (SELECT c.source_file, c.line_no, CAST(c.numTreno AS DOUBLE) AS f0, CAST(c.ritardoArr AS DOUBLE) AS f1, CAST(c.ritardoPart AS DOUBLE) AS f2, a.idx AS f3, b.idx AS f4
  FROM crows c JOIN idx a ON a.column_name = 'stazPart' AND a.label = c.stazPart JOIN idx b ON b.column_name = 'stazArr' AND b.label = c.stazArr),
s AS (SELECT stddev_samp(f0) AS s0, stddev_samp(f1) AS s1, stddev_samp(f2) AS s2, stddev_samp(f3) AS s3, stddev_samp(f4) AS s4 FROM x),
z AS (SELECT source_file, line_no,
  CASE WHEN s0 = 0 THEN 0 ELSE f0 / s0 END AS z0, CASE WHEN s1 = 0 THEN 0 ELSE f1 / s1 END AS z1, CASE WHEN s2 = 0 THEN 0 ELSE f2 / s2 END AS z2,
  CASE WHEN s3 = 0 THEN 0 ELSE f3 / s3 END AS z3, CASE WHEN s4 = 0 THEN 0 ELSE f4 / s4 END AS z4 FROM x, s),
k AS (SELECT source_file, line_no,
  CASE WHEN (z0-1.5)*(z0-1.5)+(z1-0.2)*(z1-0.2)+(z2-0.2)*(z2-0.2)+(z3-0.5)*(z3-0.5)+(z4-0.5)*(z4-0.5)
         <= (z0-1.5)*(z0-1.5)+(z1-3.0)*(z1-3.0)+(z2-3.0)*(z2-3.0)+(z3-0.5)*(z3-0.5)+(z4-0.5)*(z4-0.5) THEN 0 ELSE 1 END AS cluster FROM z)
SELECT CAST(cluster AS INTEGER) AS cluster, count(*) AS count FROM k GROUP BY cluster
