-- uses: all_movements = movements
SELECT * FROM all_movements
WHERE source_system = 'SL'
    OR upper(rtrim(account, ' ')) IN (SELECT account FROM gl_accounts WHERE account_kind IN ('savings', 'time_deposit'))
