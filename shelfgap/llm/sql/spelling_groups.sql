WITH RECURSIVE vocabulary AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3
), shortened AS MATERIALIZED (
    SELECT word, place, substr(word, 1, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM vocabulary)
), near AS (
    SELECT a.word, b.word AS other FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word != b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), counted AS (
    SELECT own.word, own.n, count(other.word) AS n_near, max(other.n) AS best_n,
           first(other.word ORDER BY other.n DESC NULLS LAST, other.word) AS best
    FROM vocabulary own LEFT JOIN near USING (word) LEFT JOIN vocabulary other ON other.word = near.other
    GROUP BY own.word, own.n
), formed AS MATERIALIZED (
    SELECT word, n, n_near, if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM counted
), rooted AS (
    SELECT word, word AS root FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON rooted.word = formed.form
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
