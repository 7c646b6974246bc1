-- Stock minus need per centre and article in the latest successful session: the start of the transfer plan.
SELECT gen_art_number, rdc, if(units > 0, units, 0) - coalesce(need, 0) AS balance
FROM (SELECT rdc, gen_art_number, sum(need) AS need FROM ${stock_cover_by_rank} GROUP BY ALL)
FULL JOIN ${latest_stock} USING (rdc, gen_art_number)
