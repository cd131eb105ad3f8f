-- Every raw journal line against every rule.
SELECT rule[1] AS check_name, rule[2] AS column_name, rule[3] AS fails, * EXCLUDE (rule)
FROM (
    SELECT *, unnest([
        ('null', 'company_code', company_code IS NULL),
        ('null', 'document_number', document_number IS NULL),
        ('null', 'document_type', document_type IS NULL),
        ('null', 'posting_date', posting_date IS NULL),
        ('null', 'amount_in_local_currency', amount_in_local_currency IS NULL),
        ('null', 'local_currency', local_currency IS NULL),
        ('length', 'account', length(rtrim(account, ' ')) IS DISTINCT FROM 7),
        ('length', 'reference_key_3', length(rtrim(reference_key_3, ' ')) <> 16),
        ('length', 'clearing_document', length(rtrim(clearing_document, ' ')) <> 10),
        ('length', 'profit_center', length(rtrim(profit_center, ' ')) <> 3),
        ('length', 'cost_center', length(rtrim(cost_center, ' ')) <> 3),
        ('too_old', 'document_date', document_date < '2025-01-01'),
        ('future', 'document_date', document_date > '2025-12-31'),
        ('quote', 'amount_in_local_currency', contains(amount_in_local_currency, '"')),
        ('currency', 'local_currency', upper(rtrim(local_currency, ' ')) <> 'XTS')
    ]) AS rule
    FROM gl_journal
)
