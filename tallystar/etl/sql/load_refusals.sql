SELECT line_no, sale_id, outcome AS reason FROM {load_outcomes} WHERE outcome <> 'loaded'
