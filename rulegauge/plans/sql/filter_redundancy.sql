SELECT * FROM scores WHERE year || month || day = '20240401'
