WITH clauses AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words
  FROM (SELECT lang, unnest(regexp_split_to_array(
                 translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
               )) AS clause
        FROM documents)
), counts AS (
  SELECT lang, words, count(*) AS f
  FROM (SELECT lang,
               unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i : i + width - 1])) AS words
        FROM clauses, range(1, 4) AS t(width))
  GROUP BY ALL
), candidates AS (
  SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
), weakest AS (
  SELECT c.lang, c.words, c.f AS a, first_part.f AS l, rest.f AS r,
         (1000000::HUGEINT * c.f * c.f // (first_part.f::HUGEINT * rest.f))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS c
  JOIN counts AS first_part ON first_part.lang = c.lang AND first_part.words = c.words[1 : k]
  JOIN counts AS rest ON rest.lang = c.lang AND rest.words = c.words[k + 1 :]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inner_pairs AS (
  SELECT lang, unnest([words[1 : 2], words[2 : 3]]) AS words, f FROM candidates WHERE len(words) = 3
), kept AS (
  SELECT *, array_to_string(words, ' ') AS phrase
  FROM weakest AS w
  WHERE NOT EXISTS (FROM inner_pairs AS p WHERE p.lang = w.lang AND p.words = w.words AND 100 * p.f >= 50 * w.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM clauses GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
