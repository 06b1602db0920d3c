SELECT belnr, number FROM ledger_lines
