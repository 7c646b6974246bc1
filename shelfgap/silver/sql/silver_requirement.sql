-- The planners' inputs per store and category.
SELECT st_cd AS werks, maj_cat,
       count(DISTINCT ten_digit) AS gen_art_count,
       sum(coalesce(listing, 0))::BIGINT AS listing_cnt,
       sum(coalesce(i_rod, 0))::BIGINT AS i_rod_cnt,
       sum(coalesce(focus_w_cap, 0))::BIGINT AS focus_w_cap_cnt,
       sum(coalesce(focus_wo_cap, 0))::BIGINT AS focus_wo_cap_cnt,
       sum(coalesce(core_flag, 0))::BIGINT AS core_cnt,
       sum(coalesce(auto_flag, 0))::BIGINT AS auto_cnt,
       sum(coalesce(hh_art, 0))::BIGINT AS hh_art_cnt,
       avg(manual_density) AS avg_manual_density,
       make_timestamp(max(upload_datetime) // 1000) AS last_upload_at
FROM requirement_inputs
GROUP BY ALL
