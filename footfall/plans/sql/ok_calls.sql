-- uses: judged_calls
SELECT DISTINCT * FROM judged_calls WHERE outcome = 'ok'
