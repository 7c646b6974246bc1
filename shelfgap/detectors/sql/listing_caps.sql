-- The week's listing rows once per dimension, with the demand and the units that its cap clips.
SELECT session_id, run_date, werks AS store, maj_cat, gen_art_number,
       unnest(['MERGE_RNG_SEG', 'RNG_SEG', 'M_YARN_02', 'WEAVE_2', 'FAB', 'CLR', 'M_VND_CD', 'FIT']) AS attr_dim,
       unnest([merge_rng_seg, rng_seg, m_yarn_02, weave_2, fab, clr, m_vnd_cd, fit]) AS attr_val,
       unnest([merge_rng_seg_req, rng_seg_req, m_yarn_02_req, weave_2_req, fab_req, clr_req, m_vnd_cd_req,
               fit_req]) AS req,
       req - mj_mbq * unnest([merge_rng_seg_cont, rng_seg_cont, m_yarn_02_cont, weave_2_cont, fab_cont, clr_cont,
                              m_vnd_cd_cont, fit_cont]) AS clipped,
       mj_mbq
FROM listing_history JOIN ${week_sessions} USING (session_id)
WHERE mj_mbq > 0 AND maj_cat IS NOT NULL
