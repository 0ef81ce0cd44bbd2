SELECT * FROM {{model_test_suite}}
