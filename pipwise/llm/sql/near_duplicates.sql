WITH RECURSIVE docs AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
         string_agg(word, ' ')
           OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
  FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
  QUALIFY place <= greatest(1, n_words - 4)
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
  SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
  GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
  SELECT one, other FROM links
  UNION SELECT reached.one, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = docs.doc_id) AS n_shingles,
       coalesce((SELECT min(other) FROM reached WHERE one = doc_id), doc_id) AS component_id
FROM docs
