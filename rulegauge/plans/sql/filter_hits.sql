SELECT * FROM hits WHERE year || month || day = '20240401'
