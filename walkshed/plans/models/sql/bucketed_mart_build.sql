SELECT * FROM {{national_mart}}
