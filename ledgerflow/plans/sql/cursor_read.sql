-- The current cursor of every feed.
SELECT feed, "date", "time", nfno FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY "date" DESC, "time" DESC, nfno DESC) AS rn FROM feed_cursor
) WHERE rn = 1
