SELECT * FROM {{top_medications}}
