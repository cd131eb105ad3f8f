-- Every raw journal line with its signed amount and the reason for refusing it, if there is one.
SELECT *,
    CASE WHEN regexp_full_match(trim(replace(amount_in_local_currency, ',', ''), ' '),
            '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN try_cast(try_cast(replace(amount_in_local_currency, ',', '') AS DECIMAL(38, 2)) AS DECIMAL(18, 2))
    END AS amount,
    CASE WHEN amount > 0 THEN amount END AS amount_dr,
    CASE WHEN amount < 0 THEN -amount END AS amount_cr,
    CASE WHEN company_code IS NULL THEN 'missing company_code'
        WHEN document_number IS NULL THEN 'missing document_number'
        WHEN document_type IS NULL THEN 'missing document_type'
        WHEN posting_date IS NULL THEN 'missing posting_date'
        WHEN account IS NULL THEN 'missing account'
        WHEN amount IS NULL AND amount_in_local_currency IS NOT NULL THEN 'bad amount'
    END AS reason
FROM gl_journal
