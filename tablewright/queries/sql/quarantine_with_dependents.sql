SELECT * FROM {stored_verdicts} WHERE reason IS NOT NULL
