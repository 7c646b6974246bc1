-- Sales with their day, once per distinct category and size of the variant.
SELECT store_code, maj_cat, sz, sale_qty, make_timestamp(sales_date // 1000)::DATE AS sales_day
FROM daily_sales
JOIN (SELECT DISTINCT article_number, maj_cat, sz FROM product_master) USING (article_number)
WHERE maj_cat IS NOT NULL AND sz IS NOT NULL
