SELECT channel, grain, period, revenue_label, profit_label, margin_label, transactions_label
FROM {captions(channel_periods)}
