-- uses: union_movements
SELECT * FROM union_movements
WHERE source_system = 'SL' OR EXISTS (FROM deposit_prefixes WHERE starts_with(upper(gl_transaction_code), prefix))
