SELECT 'document_number' AS lookup_column, * FROM gl_journal WHERE upper(rtrim(document_number, ' ')) = '1000000001'
UNION ALL
SELECT 'cleared_open_items_symbol', * FROM gl_journal WHERE upper(rtrim(cleared_open_items_symbol, ' ')) = '#H4\HELD#'
UNION ALL
SELECT 'amount_in_local_currency', * FROM gl_journal WHERE upper(rtrim(amount_in_local_currency, ' ')) = '1,000.00'
UNION ALL
SELECT 'tax_code', * FROM gl_journal WHERE upper(rtrim(tax_code, ' ')) = 'T1'
