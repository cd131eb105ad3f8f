-- uses: parsed_journal
SELECT document_number, posting_date, j.account, account_label, account_kind, j.profit_center, branch, transaction_code,
    (SELECT arg_max(description, length(prefix)) FROM deposit_prefixes
        WHERE starts_with(upper(transaction_code), prefix)) AS category,
    amount_dr, amount_cr
FROM parsed_journal j
LEFT JOIN gl_accounts a ON a.account = upper(rtrim(j.account, ' '))
LEFT JOIN profit_centers p ON p.profit_center = upper(rtrim(j.profit_center, ' '))
WHERE reason IS NULL
