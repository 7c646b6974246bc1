-- Every despatch row with decoded times.
SELECT * REPLACE (
           make_timestamp(approved_at // 1000) AS approved_at, make_timestamp(last_bdc_at // 1000) AS last_bdc_at,
           make_timestamp(do_uploaded_at // 1000) AS do_uploaded_at,
           make_timestamp(last_do_at // 1000) AS last_do_at),
       st_cd AS werks
FROM pending_allocs
