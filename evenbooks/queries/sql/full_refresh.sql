SELECT * FROM gl_journal
