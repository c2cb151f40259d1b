-- Both sign conventions of the return amount for every negative movement.
SELECT xano, storeno, trim(prdno) AS sku, qtty / 1000 AS quantity,
       (round_even((CAST(xalog2.qtty AS HUGEINT) * xalog2.price - 1000 * abs(CAST(xalog2.discount AS HUGEINT)))::DOUBLE / 100000.0 * 100, 0) / 100 + 0.0) AS amount_signed,
       (-1 * (round_even((CAST(xalog2.qtty AS HUGEINT) * xalog2.price - 1000 * abs(CAST(xalog2.discount AS HUGEINT)))::DOUBLE / 100000.0 * 100, 0) / 100 + 0.0) + 0.0) AS amount_negated
FROM xalog2 WHERE qtty < 0
