-- The series that are forecast, with their last known week and the week that really followed.
SELECT store_code, maj_cat, sz,
       sum(if(sales_day BETWEEN ${as_of-13} AND ${as_of-7}, sale_qty, 0)) AS last_week_qty,
       sum(if(sales_day BETWEEN ${as_of-6} AND ${as_of}, sale_qty, 0)) AS actual_qty
FROM ${sized_sales}
WHERE sale_qty > 0 AND store_code IS NOT NULL
GROUP BY ALL
HAVING min(sales_day) < ${as_of-6}
