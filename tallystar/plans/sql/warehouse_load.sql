SELECT * EXCLUDE (line_no, well_formed, refusal, outcome) FROM {load_outcomes} WHERE outcome = 'loaded'
