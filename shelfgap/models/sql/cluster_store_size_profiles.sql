-- The letter-size shares by which stores are grouped.
WITH sold AS (
    SELECT store_code, sz, sum(sale_qty) AS qty
    FROM daily_sales JOIN (SELECT DISTINCT article_number, sz FROM product_master) USING (article_number)
    WHERE sale_qty > 0 AND store_code IS NOT NULL AND sz IN ('XS', 'S', 'M', 'L', 'XL', 'XXL')
    GROUP BY ALL
)
SELECT store_code, units, [coalesce(by_size[sz], 0) / units FOR sz IN ['XS', 'S', 'M', 'L', 'XL', 'XXL']] AS shares
FROM (SELECT store_code, sum(qty) AS units, map_from_entries(list((sz, qty))) AS by_size FROM sold GROUP BY ALL)
