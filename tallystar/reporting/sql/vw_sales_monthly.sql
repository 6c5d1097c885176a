SELECT * FROM {monthly_summary(dated_facts)}
