-- Cursors of the two job feeds, (0, 0, 0) when a feed has none.
WITH cur AS (
  SELECT feed, "date", "time", nfno FROM (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY "date" DESC, "time" DESC, nfno DESC) AS rn FROM feed_cursor
  ) WHERE rn = 1
)
SELECT f.feed, coalesce(c."date", 0) AS "date", coalesce(c."time", 0) AS "time", coalesce(c.nfno, 0) AS nfno
FROM (VALUES ('pxa'), ('xalog2')) f(feed) LEFT JOIN cur c ON c.feed = f.feed
