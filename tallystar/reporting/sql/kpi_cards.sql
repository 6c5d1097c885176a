SELECT channel, grain, period, revenue, gross_profit, margin, transactions,
       revenue_yoy, profit_yoy, margin_yoy, transactions_yoy
FROM {comparison(channel_periods)}
