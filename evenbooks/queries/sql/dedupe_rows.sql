SELECT *, count(*) AS copies FROM gl_journal GROUP BY ALL
