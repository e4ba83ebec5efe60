-- Every landed row flagged accepted when its status is 200.
SELECT response_id, symbol, status_code, coalesce(status_code = 200, false) AS accepted FROM quote_responses
