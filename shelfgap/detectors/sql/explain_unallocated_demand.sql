-- The evidence columns of the unallocated-demand findings.
SELECT * EXCLUDE (run_date, sample_article) FROM ${unmet_requirements}
