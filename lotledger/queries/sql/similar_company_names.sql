WITH named AS (
    SELECT nif_del_adjudicatario AS nif, adjudicatario AS name
    FROM {{all_companies}}
    WHERE nif IS NOT NULL AND length(name) >= 10
),
-- levenshtein() compares bytes, so each character in use is swapped for a one-byte stand-in.
alphabet AS (
    SELECT string_agg(letter, '') AS letters, string_agg(chr(code::INT), '') AS stand_ins
    FROM (
        SELECT letter, row_number() OVER () AS code
        FROM (SELECT DISTINCT unnest(string_split(name, '')) AS letter FROM named)
    )
),
narrow AS (SELECT named.*, translate(name, letters, stand_ins) AS bytes FROM named, alphabet)
SELECT
    a.nif AS nif_a, b.nif AS nif_b, a.name AS name_a, b.name AS name_b,
    levenshtein(a.bytes, b.bytes) AS edit_distance
FROM narrow AS a JOIN narrow AS b ON a.nif < b.nif AND abs(length(a.name) - length(b.name)) <= 2
WHERE edit_distance <= 2
