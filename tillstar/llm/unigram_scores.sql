-- The log10 probability of each of the texts by the smoothed token counts of those that are not held out.
-- A space, which no word can be, stands for the end of a text.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) || [' ']) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS occurrences FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(occurrences), 0)::BIGINT AS train_tokens, count(*) AS different FROM counts
)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(occurrences) AS n_known,
    train_tokens,
    sum(log10((coalesce(occurrences, 0) + 0.5) / (train_tokens + 0.5 * (different + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
