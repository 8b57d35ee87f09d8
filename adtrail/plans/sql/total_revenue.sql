SELECT CAST(sum(amount) AS BIGINT) AS revenue FROM leads
