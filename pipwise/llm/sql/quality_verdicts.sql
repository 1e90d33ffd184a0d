WITH docs AS (
  SELECT row_number() OVER () AS row_id, doc_id, source, text, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
         list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
  FROM documents
), windows AS (
  SELECT row_id, place,
         list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
  FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), repeats AS (
  SELECT row_id, count(DISTINCT place + step) AS repeat_words
  FROM (SELECT * FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY row_id, five) > 1),
       range(5) AS t(step)
  GROUP BY row_id
), lines AS (
  SELECT row_id, source, digest, number, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
         len(regexp_extract_all(line, '\pN(?:[-.:/]?\pN)*')) AS numbers,
         CASE WHEN NOT regexp_matches(line, '\pL') OR numbers >= greatest(3, len(regexp_extract_all(line, '[\pL\pM]+')))
              THEN ' ' || array_to_string(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+'), ' ')
              ELSE regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), '\pN+', '0', 'g')
         END AS normalized
  FROM (SELECT row_id, source, digest, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS number
        FROM (SELECT *, md5(body) AS digest, string_split(body, chr(10)) AS all_lines FROM docs))
  WHERE words > 0
), boilerplate AS (
  SELECT row_id, count(*) AS removed_lines, sum(words)::BIGINT AS removed_words, list(number) AS removed
  FROM (SELECT * FROM lines
        QUALIFY count(DISTINCT digest) OVER (PARTITION BY source, normalized)
                > greatest(5, 0.002 * count(DISTINCT digest) OVER (PARTITION BY source)))
  GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeat_words, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       coalesce(removed_lines, 0) AS n_removed_lines, coalesce(removed_words, 0) AS n_removed_words,
       n_removed_words > 0 AND n_words - n_removed_words < greatest(10, 3e-1 * n_words) AS depleted,
       NOT base_failed AND NOT depleted AS kept,
       CASE WHEN removed IS NULL THEN text
            ELSE coalesce(array_to_string(
              list_filter(string_split(text, chr(10)), lambda line, number: NOT list_contains(removed, number)), chr(10)
            ), '')
       END AS clean_text
FROM docs LEFT JOIN repeats USING (row_id) LEFT JOIN boilerplate USING (row_id)
