-- Every distinct raw date key with its parsed, ISO and compact forms.
SELECT "date", CASE WHEN "date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END AS as_date,
       strftime(CASE WHEN "date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END, '%Y-%m-%d') AS iso_text,
       strftime(CASE WHEN "date" BETWEEN 10000101 AND 99991231 THEN CAST(try_strptime(CAST("date" AS VARCHAR), '%Y%m%d') AS DATE) END, '%Y%m%d') AS key_text
FROM (SELECT "date" FROM pxa UNION SELECT "date" FROM xalog2) WHERE "date" IS NOT NULL
