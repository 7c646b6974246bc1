-- Each session's drill answers along its worst category and each dimension's worst value.
WITH lines AS (
    FROM ${line_sizes} SEMI JOIN listing_sessions USING (session_id)
), worst_categories AS (
    SELECT session_id, maj_cat FROM lines GROUP BY session_id, maj_cat
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY round(sum(req - allocated), 6) DESC, maj_cat) = 1
), by_dimension AS (
    SELECT * EXCLUDE (combos), unnest(combos) AS combo,
           unnest(['MERGE_RNG_SEG', 'RNG_SEG', 'M_YARN_02', 'WEAVE_2', 'FAB', 'CLR', 'M_VND_CD', 'FIT']) AS grid_attr
    FROM lines SEMI JOIN worst_categories USING (session_id, maj_cat)
), worst_values AS (
    SELECT session_id, grid_attr, combo AS worst FROM by_dimension GROUP BY session_id, grid_attr, combo
    QUALIFY row_number() OVER (
        PARTITION BY session_id, grid_attr ORDER BY round(sum(req - allocated), 6) DESC, combo NULLS LAST) = 1
), chosen AS (
    FROM by_dimension JOIN worst_values USING (session_id, grid_attr) WHERE combo IS NOT DISTINCT FROM worst
), nodes AS (
    SELECT session_id, level, maj_cat, grid_attr, combo, sz, store, gen_art_number, opened,
           sum(req) AS r, sum(allocated) AS a, sum(shipped) AS shipped, sum(hold) AS hold
    FROM (
        SELECT 'store_article' AS level, [grid_attr, sz] AS opened, * FROM chosen
        UNION ALL BY NAME SELECT 'size' AS level, [grid_attr] AS opened, * EXCLUDE (store, gen_art_number) FROM chosen
        UNION ALL BY NAME
        SELECT 'combo' AS level, [grid_attr] AS opened, * EXCLUDE (sz, store, gen_art_number) FROM by_dimension
        UNION ALL BY NAME SELECT 'grid' AS level, * EXCLUDE (combo, sz, store, gen_art_number) FROM by_dimension
        UNION ALL BY NAME SELECT 'majcat' AS level, * EXCLUDE (sz, store, gen_art_number) FROM lines
    )
    GROUP BY ALL
)
SELECT session_id, level,
       row_number() OVER (answer ORDER BY round(r - a, 6) DESC, maj_cat, grid_attr, combo NULLS LAST, sz NULLS LAST,
                                          store, gen_art_number)::INT AS position,
       maj_cat, grid_attr, combo, sz, store, gen_art_number,
       round(r, 6) AS req, a AS allocated, round(r - a, 6) + 0 AS gap, shipped, hold,
       round(if(level = 'grid', r, sum(r) OVER answer), 6) AS parent_req,
       if(level = 'grid', a, sum(a) OVER answer) AS parent_allocated,
       round(if(level = 'grid', r - a, sum(r - a) OVER answer), 6) + 0 AS parent_gap
FROM nodes
WINDOW answer AS (PARTITION BY session_id, level, opened)
