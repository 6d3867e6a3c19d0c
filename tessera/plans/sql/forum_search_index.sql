-- Every word of every post and comment with its BM25 weight.
WITH documents AS (
  SELECT 'post' AS kind, id AS item_id, concat_ws(chr(10), title, text_content) AS body FROM posts
  UNION ALL SELECT 'comment', id, any_value(text_content) FROM comments GROUP BY id
),
words AS (SELECT kind, item_id, lower(unnest(regexp_extract_all(body, '[\p{L}\p{M}\p{N}]+'))) AS word FROM documents),
counts AS (SELECT word, kind, item_id, count(*) AS occurrences FROM words GROUP BY ALL),
lengths AS (SELECT kind, item_id, sum(occurrences) AS length FROM counts GROUP BY ALL),
holders AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
totals AS (SELECT count(*) AS documents, avg(length) AS mean FROM lengths)
SELECT word, kind, item_id, occurrences,
       ln(1 + (t.documents - h.n + 0.5) / (h.n + 0.5)) * occurrences * 2.2
         / (occurrences + 1.2 * (0.25 + 0.75 * l.length / t.mean)) AS weight
FROM counts JOIN lengths l USING (kind, item_id) JOIN holders h USING (word), totals t
