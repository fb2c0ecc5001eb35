SELECT * FROM marketing_calls
