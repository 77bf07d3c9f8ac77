WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), phrases (label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), places AS (
    SELECT doc_id, label,
           unnest([start FOR start IN range(len(words)) IF words[start + 1 : start + len(phrase)] = phrase]) AS start
    FROM split JOIN phrases ON list_contains(words, phrase[1])
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
