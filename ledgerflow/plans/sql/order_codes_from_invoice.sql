-- Sales order code of every distinct invoice number and series.
SELECT nfno, nfse, CAST(nfno AS VARCHAR) || '/' || nfse AS order_code, count(*) AS headers
FROM pxa GROUP BY nfno, nfse
