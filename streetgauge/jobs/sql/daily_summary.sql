SELECT * FROM ${daily_summaries} WHERE summary_date = '2024-01-30'
