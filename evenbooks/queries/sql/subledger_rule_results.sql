-- Every raw subledger row against every rule.
SELECT rule[1] AS check_name, rule[2] AS column_name, rule[3] AS fails, * EXCLUDE (rule, category, flag, unsound)
FROM (
    SELECT *, rtrim(transaction_category, ' ') AS category, rtrim(transaction_reversal_flag, ' ') AS flag,
        coalesce(transaction_total_amount < 0, true) AS unsound,
        unnest([
            ('null', 'transaction_posting_date', transaction_posting_date IS NULL),
            ('too_old', 'transaction_posting_date', transaction_posting_date < '2020-01-01'),
            ('future', 'transaction_posting_date', transaction_posting_date > '2025-12-31'),
            ('null', 'transaction_type_code', transaction_type_code IS NULL),
            ('bad_debit', 'transaction_total_amount', unsound AND category = '0'),
            ('bad_credit', 'transaction_total_amount', unsound AND category = '1'),
            ('bad_normal', 'transaction_total_amount', unsound AND flag = '0'),
            ('bad_reversal', 'transaction_total_amount', unsound AND flag = '1'),
            ('domain', 'transaction_category', coalesce(category, '') NOT IN ('0', '1')),
            ('domain', 'transaction_reversal_flag', coalesce(flag, '') NOT IN ('0', '1'))
        ]) AS rule
    FROM sl_aggregates
)
