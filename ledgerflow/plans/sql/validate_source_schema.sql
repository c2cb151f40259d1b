-- Row, null and blank counts of every declared column of the eight ERP tables.
SELECT 'pxa' AS table_name, 'xano' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("xano") AS nulls, 0 AS blanks FROM pxa
UNION ALL
SELECT 'pxa' AS table_name, 'storeno' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("storeno") AS nulls, 0 AS blanks FROM pxa
UNION ALL
SELECT 'pxa' AS table_name, 'custno' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("custno") AS nulls, 0 AS blanks FROM pxa
UNION ALL
SELECT 'pxa' AS table_name, 'date' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("date") AS nulls, 0 AS blanks FROM pxa
UNION ALL
SELECT 'pxa' AS table_name, 'time' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("time") AS nulls, 0 AS blanks FROM pxa
UNION ALL
SELECT 'pxa' AS table_name, 'nfno' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("nfno") AS nulls, 0 AS blanks FROM pxa
UNION ALL
SELECT 'pxa' AS table_name, 'nfse' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("nfse") AS nulls, count(*) FILTER (WHERE trim("nfse") = '') AS blanks FROM pxa
UNION ALL
SELECT 'pxa' AS table_name, 'loaded_at' AS column_name, 'timestamp' AS data_type, count(*) AS "rows", count(*) - count("loaded_at") AS nulls, 0 AS blanks FROM pxa
UNION ALL
SELECT 'pxaprd' AS table_name, 'xano' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("xano") AS nulls, 0 AS blanks FROM pxaprd
UNION ALL
SELECT 'pxaprd' AS table_name, 'storeno' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("storeno") AS nulls, 0 AS blanks FROM pxaprd
UNION ALL
SELECT 'pxaprd' AS table_name, 'prdno' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("prdno") AS nulls, count(*) FILTER (WHERE trim("prdno") = '') AS blanks FROM pxaprd
UNION ALL
SELECT 'pxaprd' AS table_name, 'qtty' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("qtty") AS nulls, 0 AS blanks FROM pxaprd
UNION ALL
SELECT 'xaprd2' AS table_name, 'xano' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("xano") AS nulls, 0 AS blanks FROM xaprd2
UNION ALL
SELECT 'xaprd2' AS table_name, 'storeno' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("storeno") AS nulls, 0 AS blanks FROM xaprd2
UNION ALL
SELECT 'xaprd2' AS table_name, 'prdno' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("prdno") AS nulls, count(*) FILTER (WHERE trim("prdno") = '') AS blanks FROM xaprd2
UNION ALL
SELECT 'xaprd2' AS table_name, 'precoUnitario' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("precoUnitario") AS nulls, 0 AS blanks FROM xaprd2
UNION ALL
SELECT 'xalog2' AS table_name, 'xano' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("xano") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'storeno' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("storeno") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'custno' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("custno") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'prdno' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("prdno") AS nulls, count(*) FILTER (WHERE trim("prdno") = '') AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'date' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("date") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'time' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("time") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'doc' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("doc") AS nulls, count(*) FILTER (WHERE trim("doc") = '') AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'qtty' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("qtty") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'price' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("price") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'discount' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("discount") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'xalog2' AS table_name, 'loaded_at' AS column_name, 'timestamp' AS data_type, count(*) AS "rows", count(*) - count("loaded_at") AS nulls, 0 AS blanks FROM xalog2
UNION ALL
SELECT 'inv' AS table_name, 'storeno' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("storeno") AS nulls, 0 AS blanks FROM inv
UNION ALL
SELECT 'inv' AS table_name, 'auxLong1' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("auxLong1") AS nulls, 0 AS blanks FROM inv
UNION ALL
SELECT 'inv' AS table_name, 'nfNfno' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("nfNfno") AS nulls, 0 AS blanks FROM inv
UNION ALL
SELECT 'custp' AS table_name, 'no' AS column_name, 'bigint' AS data_type, count(*) AS "rows", count(*) - count("no") AS nulls, 0 AS blanks FROM custp
UNION ALL
SELECT 'custp' AS table_name, 'cpf_cgc' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("cpf_cgc") AS nulls, count(*) FILTER (WHERE trim("cpf_cgc") = '') AS blanks FROM custp
UNION ALL
SELECT 'custp' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("name") AS nulls, count(*) FILTER (WHERE trim("name") = '') AS blanks FROM custp
UNION ALL
SELECT 'custp' AS table_name, 'ddd' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("ddd") AS nulls, count(*) FILTER (WHERE trim("ddd") = '') AS blanks FROM custp
UNION ALL
SELECT 'custp' AS table_name, 'tel' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("tel") AS nulls, count(*) FILTER (WHERE trim("tel") = '') AS blanks FROM custp
UNION ALL
SELECT 'custp' AS table_name, 'email' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("email") AS nulls, count(*) FILTER (WHERE trim("email") = '') AS blanks FROM custp
UNION ALL
SELECT 'prd' AS table_name, 'no' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("no") AS nulls, count(*) FILTER (WHERE trim("no") = '') AS blanks FROM prd
UNION ALL
SELECT 'prd' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("name") AS nulls, count(*) FILTER (WHERE trim("name") = '') AS blanks FROM prd
UNION ALL
SELECT 'prd' AS table_name, 'typeno' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("typeno") AS nulls, 0 AS blanks FROM prd
UNION ALL
SELECT 'prdtype' AS table_name, 'no' AS column_name, 'int' AS data_type, count(*) AS "rows", count(*) - count("no") AS nulls, 0 AS blanks FROM prdtype
UNION ALL
SELECT 'prdtype' AS table_name, 'name' AS column_name, 'string' AS data_type, count(*) AS "rows", count(*) - count("name") AS nulls, count(*) FILTER (WHERE trim("name") = '') AS blanks FROM prdtype
