SELECT * FROM decision_events WHERE year || month || day IN ('20240331', '20240401')
