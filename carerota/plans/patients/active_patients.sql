SELECT * FROM patient WHERE active
