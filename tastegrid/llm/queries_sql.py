"""Reference DuckDB SQL for the results of ``llm.queries``, not intended to scale."""

FILTER_STEPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
failures AS (
    SELECT part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
           unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5),
outcomes AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') = failed AS arrives
    FROM failures, steps),
counts AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (arrives AND NOT fails) AS kept,
           count(*) FILTER (arrives AND fails) AS removed,
           count(*) FILTER (fails AND NOT arrives) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (arrives AND fails AND good) AS good_lost,
           count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost
    FROM outcomes GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counts"""
