-- uses: recon_bank
SELECT s.line_id, s.account, s.posting_date, s.reference AS statement_reference, g.reference AS gl_reference,
    g.document_number, levenshtein(s.reference, g.reference)::INTEGER AS edit_distance,
    s.statement_amount::DECIMAL(27, 2) - g.gl_amount AS variance
FROM recon_bank s JOIN recon_bank g USING (account, posting_date)
WHERE s.status = 'STATEMENT ONLY' AND g.status = 'GL ONLY' AND edit_distance <= 2
QUALIFY row_number() OVER (
    PARTITION BY s.line_id
    ORDER BY edit_distance, abs(s.variance + g.variance), g.reference, g.document_number, g.gl_amount
) = 1
