-- One master row per store code: the one with the lowest name.
SELECT DISTINCT ON (st_cd) st_cd AS store, st_nm AS store_name, st_zone AS store_zone, st_state AS store_state
FROM store_master
ORDER BY st_cd, st_nm NULLS LAST, st_zone NULLS FIRST, st_state NULLS FIRST
