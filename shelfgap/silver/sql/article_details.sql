-- One master row per article: its lowest variant.
SELECT DISTINCT ON (gen_art_number)
       gen_art_number, gen_art_desc, maj_cat AS prod_maj_cat, mrp AS prod_mrp, ssn AS prod_ssn
FROM product_master
ORDER BY gen_art_number, article_number NULLS LAST,
         mrp NULLS FIRST, ssn NULLS FIRST, gen_art_desc NULLS FIRST, maj_cat NULLS FIRST
