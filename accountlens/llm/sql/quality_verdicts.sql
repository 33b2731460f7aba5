-- Every document's counts, and the quality rules that it fails.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           lower(regexp_extract(coalesce(lang, ''), '[A-Za-z]+'))
               IN ('', 'und', 'en', 'fr', 'de', 'es') AS has_stop_list
    FROM documents
), split AS (
    SELECT text,
           regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT DISTINCT text FROM texts)
), windows AS (
    SELECT md5(text) AS digest,
           unnest(range(1, len(words) - 6)) AS start,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS phrase
    FROM split
), repeated AS (
    SELECT digest, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY digest, phrase) > 1), range(8) steps(step)
    GROUP BY digest
), counts AS (
    SELECT text,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len([word FOR word IN words IF list_contains(string_split(
               'the of and to a in is that it for was on with as be by this are at from have not or an'
               || ' de la le et les des en un du une que pour est dans qui par au sur pas avec'
               || ' der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als'
               || ' de la que el en y los se las del un por con no una su para al es lo',
               ' '), lower(word))]) AS n_stop_words,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•]\s')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_cut_off_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeated ON digest = md5(text)
), judged AS (
    SELECT *, concat_ws(',',
               if(n_words < 20, 'too_short', NULL),
               if(n_repeat_words > 0.3 * n_words, 'repeated_passages', NULL),
               if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
               if(n_symbols > 0.1 * n_words, 'symbols', NULL),
               if(n_non_letters > 0.35 * word_chars, 'few_letters', NULL),
               if(n_capitals > 0.3 * word_chars, 'shouting', NULL),
               if(has_stop_list AND n_stop_words < 0.03 * n_words, 'few_stop_words', NULL),
               if(n_dup_lines > 0.4 * n_lines, 'repeated_lines', NULL),
               if(n_bullet_lines > 0.9 * n_lines, 'bullet_lines', NULL),
               if(n_cut_off_lines > 0.3 * n_lines, 'cut_off_lines', NULL)) AS failed_rules
    FROM counts JOIN texts USING (text)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       failed_rules = '' AS kept,
       failed_rules
FROM judged
