SELECT outcome, count(line_no) AS row_count
FROM unnest(['null_key', 'duplicate', 'bad_value', 'no_status', 'cancelled', 'returned', 'sold']) AS o(outcome)
LEFT JOIN {row_outcomes(extract_rows)} USING (outcome)
GROUP BY outcome
