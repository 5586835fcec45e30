SELECT * FROM verdict_events WHERE year || month || day = '20240401'
