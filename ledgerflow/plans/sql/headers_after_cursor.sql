-- Per store, the sale headers strictly after the current sales cursor.
SELECT m.storeno, count(*) AS header_rows, count(DISTINCT m.nfno) AS invoices,
       min(m."date") AS first_date, max(m."date") AS last_date
FROM pxa m CROSS JOIN (SELECT "date" AS cd, "time" AS ct, nfno AS cn FROM feed_cursor WHERE feed = 'pxa'
      ORDER BY "date" DESC, "time" DESC, nfno DESC LIMIT 1) k
WHERE (m."date" > k.cd OR (m."date" = k.cd AND m."time" > k.ct) OR (m."date" = k.cd AND m."time" = k.ct AND m.nfno > k.cn))
GROUP BY m.storeno
