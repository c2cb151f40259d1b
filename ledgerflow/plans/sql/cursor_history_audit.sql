-- Commits, distinct keys, regressions and save times per feed.
SELECT feed, count(*) AS commits,
       count(DISTINCT ("date", "time", nfno)) AS distinct_keys,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM feed_cursor e WHERE e.feed = h.feed AND e.saved_at < h.saved_at
           AND (e."date" > h."date" OR (e."date" = h."date" AND e."time" > h."time")
                OR (e."date" = h."date" AND e."time" = h."time" AND e.nfno > h.nfno)))) AS regressions,
       min(saved_at) AS first_saved, max(saved_at) AS last_saved
FROM feed_cursor h GROUP BY feed
