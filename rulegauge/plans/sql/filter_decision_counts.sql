SELECT * FROM decision_counts WHERE year || month || day = '20240401'
