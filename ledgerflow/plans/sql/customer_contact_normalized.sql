-- The customer part of the published record for every customer.
SELECT no AS client_internal_code, cpf_cgc AS document, name AS client_name,
       '(' || substring(ddd, 1, 2) || ')' || substring(tel, 1, 9) AS number, email
FROM custp
