WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), frequent AS (
    SELECT lang, run AS words, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(words) - size + 2),
                                             lambda start: words[start:start + size - 1])) AS run
          FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL HAVING count(*) >= 30
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * whole.f // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[1:k]
    JOIN frequent AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), inner_runs AS (
    SELECT lang, words[first:last] AS words, f
    FROM frequent, range(1, 4) AS firsts(first), range(2, 5) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
)
SELECT lang,
       row_number() OVER (PARTITION BY lang
                          ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM cuts
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM inner_runs AS run
    WHERE run.lang = cuts.lang AND run.words = cuts.words AND 100 * run.f >= 80 * cuts.a)
QUALIFY rank <= 2000
