-- The latest sale-header key of every store.
SELECT storeno, max("date") FILTER (WHERE rn = 1) AS "date", max(t) FILTER (WHERE rn = 1) AS "time",
       max(n) FILTER (WHERE rn = 1) AS nfno, count(*) AS headers
FROM (SELECT storeno, "date", coalesce("time", -1) AS t, coalesce(nfno, -1) AS n,
             row_number() OVER (PARTITION BY storeno ORDER BY "date" DESC, coalesce("time", -1) DESC, coalesce(nfno, -1) DESC) AS rn
      FROM pxa WHERE "date" IS NOT NULL)
GROUP BY storeno
