SELECT * FROM {row_outcomes(history_rows)} WHERE outcome IN ('sold', 'returned')
